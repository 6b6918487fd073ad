-- metro_panel_validation: DuckDB statement of what the query returns, over the raw tables as views.
WITH g AS (SELECT cbsa_code, yq, year, firms_founded_yoy, industry_count_new, top_industry_share_new, fhfa_yoy, zillow_yoy, fhfa_index, zillow_price_q, metro_name, count(*) AS copies FROM metro_quarterly GROUP BY ALL),
f AS (SELECT *, NOT coalesce(regexp_full_match(yq, '[0-9]{4}Q[1-4]'), false) AS malformed, coalesce(regexp_full_match(yq, '[0-9]{4}Q[1-4]'), false) AND CAST(substr(yq, 1, 4) AS INTEGER) <> year AS mismatch, ((firms_founded_yoy IS NOT NULL AND NOT isfinite(firms_founded_yoy)) OR (industry_count_new IS NOT NULL AND NOT isfinite(industry_count_new)) OR (top_industry_share_new IS NOT NULL AND NOT isfinite(top_industry_share_new)) OR (fhfa_yoy IS NOT NULL AND NOT isfinite(fhfa_yoy)) OR (zillow_yoy IS NOT NULL AND NOT isfinite(zillow_yoy)) OR (fhfa_index IS NOT NULL AND NOT isfinite(fhfa_index)) OR (zillow_price_q IS NOT NULL AND NOT isfinite(zillow_price_q))) AS nonfinite FROM g),
r AS (SELECT cbsa_code, yq, year, 'malformed_yq' AS reason, copies, copies AS times FROM f WHERE malformed UNION ALL SELECT cbsa_code, yq, year, 'year_mismatch', copies, copies FROM f WHERE mismatch UNION ALL SELECT cbsa_code, yq, year, 'repeated_row', copies, copies - 1 FROM f WHERE copies > 1 UNION ALL SELECT cbsa_code, yq, year, 'non_finite', copies, copies FROM f WHERE nonfinite)
SELECT cbsa_code, yq, year, reason, copies FROM r, range(times) t(i)
