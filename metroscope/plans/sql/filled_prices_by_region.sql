-- filled_prices_by_region: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_')))),
w AS (SELECT RegionID, date, price, last_value(CASE WHEN price IS NOT NULL THEN date END IGNORE NULLS) OVER (PARTITION BY RegionID ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d0, last_value(price IGNORE NULLS) OVER (PARTITION BY RegionID ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p0 FROM lp)
SELECT RegionID, date, price, p0 AS price_filled, price IS NULL AND p0 IS NOT NULL AS was_filled FROM w
