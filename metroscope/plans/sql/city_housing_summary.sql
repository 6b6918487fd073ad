-- city_housing_summary: DuckDB statement of what the query returns, over the raw tables as views.
WITH hd0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, Date AS date, hpi_index FROM (SELECT DISTINCT * FROM house_price_index WHERE hpi_index IS NOT NULL AND City IS NOT NULL)),
hd AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM hd0),
day AS (SELECT city, state, date, avg(hpi_index) AS hpi_index FROM hd GROUP BY ALL)
SELECT city, state, min(date) AS earliest_housing_date, max(date) AS latest_housing_date, arg_min(hpi_index, date) AS first_index, arg_max(hpi_index, date) AS hpi_index, CASE WHEN arg_min(hpi_index, date) = 0 THEN NULL ELSE 100 * (arg_max(hpi_index, date) / arg_min(hpi_index, date) - 1) END AS pct_change, count(*) AS quarters FROM day GROUP BY city, state
