-- metro_metrics: DuckDB statement of what the query returns, over the raw tables as views.
WITH panel AS (SELECT cbsa_code, metro_name, year, yq, CASE WHEN isfinite(firms_founded_yoy) THEN firms_founded_yoy END AS firms_founded_yoy, CASE WHEN isfinite(industry_count_new) THEN industry_count_new END AS industry_count_new, CASE WHEN isfinite(top_industry_share_new) THEN top_industry_share_new END AS top_industry_share_new, CASE WHEN isfinite(fhfa_yoy) THEN fhfa_yoy END AS fhfa_yoy, CASE WHEN isfinite(zillow_yoy) THEN zillow_yoy END AS zillow_yoy, CASE WHEN isfinite(fhfa_index) THEN fhfa_index END AS fhfa_index, CASE WHEN isfinite(zillow_price_q) THEN zillow_price_q END AS zillow_price_q FROM metro_quarterly WHERE year >= 2010),
metrics AS (SELECT cbsa_code, avg(firms_founded_yoy) AS firms_founded_yoy, avg(industry_count_new) AS industry_count_new, avg(top_industry_share_new) AS top_industry_share_new, avg(fhfa_yoy) AS fhfa_yoy, avg(zillow_yoy) AS zillow_yoy, avg(fhfa_index) AS fhfa_index, avg(zillow_price_q) AS zillow_price_q, (min({'y': year, 'q': CASE WHEN regexp_full_match(yq, '[0-9]{4}Q[1-4]') THEN CAST(substr(yq, 6, 1) AS INTEGER) ELSE 9 END, 'n': metro_name}) FILTER (WHERE metro_name IS NOT NULL)).n AS metro_name FROM panel GROUP BY cbsa_code HAVING avg(firms_founded_yoy) IS NOT NULL OR avg(industry_count_new) IS NOT NULL OR avg(top_industry_share_new) IS NOT NULL OR avg(fhfa_yoy) IS NOT NULL OR avg(zillow_yoy) IS NOT NULL OR avg(fhfa_index) IS NOT NULL OR avg(zillow_price_q) IS NOT NULL)
SELECT * FROM metrics
