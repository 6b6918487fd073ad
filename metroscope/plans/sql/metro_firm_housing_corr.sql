-- metro_firm_housing_corr: DuckDB statement of what the query returns, over the raw tables as views.
WITH panel AS (SELECT cbsa_code, metro_name, year, yq, CASE WHEN isfinite(firms_founded_yoy) THEN firms_founded_yoy END AS firms_founded_yoy, CASE WHEN isfinite(industry_count_new) THEN industry_count_new END AS industry_count_new, CASE WHEN isfinite(top_industry_share_new) THEN top_industry_share_new END AS top_industry_share_new, CASE WHEN isfinite(fhfa_yoy) THEN fhfa_yoy END AS fhfa_yoy, CASE WHEN isfinite(zillow_yoy) THEN zillow_yoy END AS zillow_yoy, CASE WHEN isfinite(fhfa_index) THEN fhfa_index END AS fhfa_index, CASE WHEN isfinite(zillow_price_q) THEN zillow_price_q END AS zillow_price_q FROM metro_quarterly WHERE year >= 2010),
corr AS (SELECT cbsa_code, count(*) FILTER (WHERE firms_founded_yoy IS NOT NULL AND fhfa_yoy IS NOT NULL) AS pairs, CASE WHEN count(*) FILTER (WHERE firms_founded_yoy IS NOT NULL AND fhfa_yoy IS NOT NULL) >= 8 AND min(firms_founded_yoy) FILTER (WHERE fhfa_yoy IS NOT NULL) < max(firms_founded_yoy) FILTER (WHERE fhfa_yoy IS NOT NULL) AND min(fhfa_yoy) FILTER (WHERE firms_founded_yoy IS NOT NULL) < max(fhfa_yoy) FILTER (WHERE firms_founded_yoy IS NOT NULL) THEN greatest(-1.0, least(1.0, corr(firms_founded_yoy, fhfa_yoy))) END AS firm_housing_corr FROM panel GROUP BY cbsa_code)
SELECT cbsa_code, pairs, firm_housing_corr FROM corr
