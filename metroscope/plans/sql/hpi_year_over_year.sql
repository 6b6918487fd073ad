-- hpi_year_over_year: DuckDB statement of what the query returns, over the raw tables as views.
WITH hd0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, Date AS date, hpi_index FROM (SELECT DISTINCT * FROM house_price_index WHERE hpi_index IS NOT NULL AND City IS NOT NULL)),
hd AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM hd0),
day AS (SELECT city, state, date, avg(hpi_index) AS hpi_index FROM hd GROUP BY ALL),
q AS (SELECT *, year(date) * 4 + quarter(date) AS qi FROM day)
SELECT a.city, a.state, a.date, a.hpi_index, CASE WHEN b.hpi_index IS NULL OR b.hpi_index = 0 THEN NULL ELSE a.hpi_index / b.hpi_index - 1 END AS hpi_yoy FROM q a LEFT JOIN q b ON a.city IS NOT DISTINCT FROM b.city AND a.state IS NOT DISTINCT FROM b.state AND b.qi = a.qi - 4
