-- region_name_collisions: DuckDB statement of what the query returns, over the raw tables as views.
WITH r AS (SELECT RegionID, regexp_replace(RegionName, '^\s+|\s+$', '', 'g') AS region_name, RegionType, regexp_replace(StateName, '^\s+|\s+$', '', 'g') AS st FROM region_prices WHERE RegionName IS NOT NULL)
SELECT region_name, list_sort(list_distinct(list(RegionID))) AS region_ids, list_sort(list_distinct(list(RegionType))) AS region_types, count(DISTINCT st) AS states FROM r GROUP BY region_name HAVING count(DISTINCT RegionID) >= 2
