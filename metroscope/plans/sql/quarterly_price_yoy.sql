-- quarterly_price_yoy: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_')))),
lv AS (SELECT RegionID, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, avg(price) AS price_q, count(*) AS months FROM lp WHERE price IS NOT NULL GROUP BY ALL)
SELECT a.RegionID, a.year, a.quarter, a.price_q, CASE WHEN b.price_q IS NULL OR b.price_q = 0 THEN NULL ELSE a.price_q / b.price_q - 1 END AS price_yoy FROM lv a LEFT JOIN lv b ON a.RegionID = b.RegionID AND b.year = a.year - 1 AND b.quarter = a.quarter
