-- long_prices: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_'))))
SELECT * FROM lp
