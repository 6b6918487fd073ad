-- panel_metric_bounds: DuckDB statement of what the query returns, over the raw tables as views.
WITH r AS (SELECT * FROM metro_quarterly WHERE year >= 2010),
l AS (SELECT 'firms_founded_yoy' AS metric, firms_founded_yoy AS raw FROM r UNION ALL SELECT 'industry_count_new' AS metric, industry_count_new AS raw FROM r UNION ALL SELECT 'top_industry_share_new' AS metric, top_industry_share_new AS raw FROM r UNION ALL SELECT 'fhfa_yoy' AS metric, fhfa_yoy AS raw FROM r UNION ALL SELECT 'zillow_yoy' AS metric, zillow_yoy AS raw FROM r UNION ALL SELECT 'fhfa_index' AS metric, fhfa_index AS raw FROM r UNION ALL SELECT 'zillow_price_q' AS metric, zillow_price_q AS raw FROM r)
SELECT metric, min(CASE WHEN isfinite(raw) THEN raw END) AS min_value, max(CASE WHEN isfinite(raw) THEN raw END) AS max_value, count(CASE WHEN isfinite(raw) THEN raw END) AS non_null, count(*) FILTER (WHERE raw IS NOT NULL AND NOT isfinite(raw)) AS non_finite FROM l GROUP BY metric
