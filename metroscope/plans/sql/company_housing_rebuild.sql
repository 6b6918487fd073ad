-- company_housing_rebuild: DuckDB statement of what the query returns, over the raw tables as views.
WITH hd0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, Date AS date, hpi_index FROM (SELECT DISTINCT * FROM house_price_index WHERE hpi_index IS NOT NULL AND City IS NOT NULL)),
hd AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM hd0),
day AS (SELECT city, state, date, avg(hpi_index) AS hpi_index FROM hd GROUP BY ALL),
summ AS (SELECT city, state, max_by(hpi_index, date) AS hpi_index, min(date) AS earliest_housing_date, max(date) AS latest_housing_date, CASE WHEN min_by(hpi_index, date) = 0 THEN NULL ELSE 100 * (max_by(hpi_index, date) / min_by(hpi_index, date) - 1) END AS pct_change FROM day GROUP BY city, state),
ss AS (SELECT 'companies_major' AS source, company_id AS source_id, city, state, size FROM companies_major UNION ALL SELECT 'businesses_active', business_id, city, state, NULL FROM businesses_active UNION ALL SELECT 'company_directory', record_id, locality, state, size FROM company_directory),
ssk0 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, source, source_id, size FROM ss),
ssk AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM ssk0)
SELECT k.source, k.source_id, k.city, k.state, k.size, s.hpi_index, s.earliest_housing_date, s.latest_housing_date, s.pct_change FROM ssk k LEFT JOIN summ s ON k.city = s.city AND k.state = s.state
