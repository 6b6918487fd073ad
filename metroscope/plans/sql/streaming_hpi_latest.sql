-- streaming_hpi_latest: DuckDB statement of what the query returns, over the raw tables as views.
WITH hl0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, City AS rc, State AS rs, Date, hpi_index FROM (SELECT * FROM house_price_index WHERE hpi_index IS NOT NULL AND City IS NOT NULL)),
hl AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM hl0),
mx AS (SELECT city, state, max(Date) AS latest_date, count(*) AS rows_seen FROM hl GROUP BY ALL),
dv AS (SELECT DISTINCT h.city, h.state, h.rc, h.rs, h.hpi_index FROM hl h JOIN mx m ON h.city IS NOT DISTINCT FROM m.city AND h.state IS NOT DISTINCT FROM m.state AND h.Date = m.latest_date)
SELECT m.city, m.state, m.latest_date, (SELECT avg(hpi_index) FROM dv WHERE dv.city IS NOT DISTINCT FROM m.city AND dv.state IS NOT DISTINCT FROM m.state) AS hpi_index, m.rows_seen FROM mx m
