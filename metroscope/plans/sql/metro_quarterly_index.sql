-- metro_quarterly_index: DuckDB statement of what the query returns, over the raw tables as views.
WITH hd0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, Date AS date, hpi_index FROM (SELECT DISTINCT * FROM house_price_index WHERE hpi_index IS NOT NULL AND City IS NOT NULL)),
hd AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM hd0),
day AS (SELECT city, state, date, avg(hpi_index) AS hpi_index FROM hd GROUP BY ALL),
xw00 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, cbsa_code FROM metro_cities),
xw0 AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM xw00),
xw AS (SELECT DISTINCT city, state, cbsa_code FROM xw0),
mq AS (SELECT x.cbsa_code, CAST(year(d.date) AS INTEGER) AS year, CAST(quarter(d.date) AS INTEGER) AS quarter, avg(d.hpi_index) AS fhfa_index, count(*) AS cities FROM day d JOIN xw x ON d.city = x.city AND d.state = x.state GROUP BY ALL)
SELECT a.cbsa_code, a.year, a.quarter, a.fhfa_index, a.cities, CASE WHEN b.fhfa_index IS NULL OR b.fhfa_index = 0 THEN NULL ELSE a.fhfa_index / b.fhfa_index - 1 END AS fhfa_yoy FROM mq a LEFT JOIN mq b ON a.cbsa_code = b.cbsa_code AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 4
