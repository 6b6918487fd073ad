-- combined_housing: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_')))),
sl AS (SELECT RegionID, SizeRank, regexp_replace(RegionName, '^\s+|\s+$', '', 'g') AS RegionName, RegionType, regexp_replace(StateName, '^\s+|\s+$', '', 'g') AS StateName, date, price FROM lp),
fl AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, date, last_value(price IGNORE NULLS) OVER (PARTITION BY RegionName ORDER BY date, RegionID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM sl),
sr AS (SELECT string_split(RegionName, ', ')[1] AS city, string_split(RegionName, ', ')[2] AS state, date, RegionID, SizeRank, RegionName, RegionType, StateName, price FROM fl WHERE price IS NOT NULL),
comb AS (SELECT coalesce(h.City, s.city) AS city, coalesce(h.State, s.state) AS state, coalesce(h.Date, s.date) AS date, h.hpi_index, s.RegionID, s.SizeRank, s.RegionName, s.RegionType, s.StateName, s.price FROM house_price_index h FULL JOIN sr s ON h.City IS NOT DISTINCT FROM s.city AND h.State IS NOT DISTINCT FROM s.state AND h.Date IS NOT DISTINCT FROM s.date)
SELECT city, state, date, hpi_index, RegionID, SizeRank, RegionName, RegionType, StateName, price FROM comb
