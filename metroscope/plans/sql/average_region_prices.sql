-- average_region_prices: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_')))),
sl AS (SELECT RegionID, SizeRank, regexp_replace(RegionName, '^\s+|\s+$', '', 'g') AS RegionName, RegionType, regexp_replace(StateName, '^\s+|\s+$', '', 'g') AS StateName, date, price FROM lp),
fl AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, date, last_value(price IGNORE NULLS) OVER (PARTITION BY RegionName ORDER BY date, RegionID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM sl)
SELECT RegionName AS city, StateName AS state, date, avg(price) AS average_price FROM fl GROUP BY ALL
