-- place_name_normalization: DuckDB statement of what the query returns, over the raw tables as views.
WITH rp AS (SELECT 'hpi' AS source, City AS raw_city, State AS raw_state FROM house_price_index UNION ALL SELECT 'companies_major', city, state FROM companies_major UNION ALL SELECT 'businesses_active', city, state FROM businesses_active UNION ALL SELECT 'company_directory', locality, state FROM company_directory UNION ALL SELECT 'company_housing', city_x, state FROM company_housing),
rc AS (SELECT source, raw_city, raw_state, count(*) AS rows FROM rp GROUP BY ALL),
rk0 AS (SELECT replace(regexp_replace(raw_city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(raw_state, '^\s+|\s+$', '', 'g')) AS state, source, raw_city, raw_state, rows FROM rc),
rk AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM rk0),
xw00 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, cbsa_code FROM metro_cities),
xw0 AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM xw00),
xw AS (SELECT DISTINCT city, state, cbsa_code FROM xw0)
SELECT source, raw_city, raw_state, city, state, rows, EXISTS (SELECT 1 FROM xw WHERE xw.city = rk.city AND xw.state = rk.state) AS in_crosswalk FROM rk
