-- hpi_spelling_conflicts: DuckDB statement of what the query returns, over the raw tables as views.
WITH sp0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, City AS raw_city, Date FROM (SELECT * FROM house_price_index WHERE City IS NOT NULL)),
sp AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM sp0)
SELECT city, state, list_sort(list_distinct(list(raw_city))) AS spellings, count(*) AS rows, count(DISTINCT Date) AS dates FROM sp GROUP BY city, state HAVING count(DISTINCT raw_city) >= 2
