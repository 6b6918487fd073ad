-- companies_with_housing_clean_keys_first: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_')))),
sl AS (SELECT RegionID, SizeRank, regexp_replace(RegionName, '^\s+|\s+$', '', 'g') AS RegionName, RegionType, regexp_replace(StateName, '^\s+|\s+$', '', 'g') AS StateName, date, price FROM lp),
fl AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, date, last_value(price IGNORE NULLS) OVER (PARTITION BY RegionName ORDER BY date, RegionID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM sl),
sr AS (SELECT string_split(RegionName, ', ')[1] AS city, string_split(RegionName, ', ')[2] AS state, date, RegionID, SizeRank, RegionName, RegionType, StateName, price FROM fl WHERE price IS NOT NULL),
hk0 AS (SELECT replace(regexp_replace(City, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS state, Date AS date, hpi_index FROM house_price_index),
hk AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM hk0),
sk0 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, date, RegionID, SizeRank, RegionName, RegionType, StateName, price FROM sr),
sk AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM sk0),
comb2 AS (SELECT coalesce(h.city, s.city) AS city, coalesce(h.state, s.state) AS state, coalesce(h.date, s.date) AS date, h.hpi_index, s.RegionID, s.SizeRank, s.RegionName, s.RegionType, s.StateName, s.price FROM hk h FULL JOIN sk s ON h.city IS NOT DISTINCT FROM s.city AND h.state IS NOT DISTINCT FROM s.state AND h.date IS NOT DISTINCT FROM s.date),
snap AS (SELECT * FROM comb2 WHERE date = (SELECT max(date) FROM comb2)),
st AS (SELECT company_id, name, city, state, founded, size, industry, employees, website, NULL::BIGINT AS business_id, NULL AS business_name, NULL AS naics_code, NULL AS status, NULL::DATE AS registered_on, NULL::TIMESTAMP AS updated_at, NULL AS description, NULL::BIGINT AS record_id, NULL AS domain, NULL AS country, NULL::BIGINT AS employee_estimate, NULL::TIMESTAMP AS listed_at, NULL::TIMESTAMP AS ingested_at FROM companies_major UNION ALL SELECT NULL, NULL, city, state, founded, NULL, industry, NULL, NULL, business_id, business_name, naics_code, status, registered_on, timezone('UTC', updated_at), description, NULL, NULL, NULL, NULL, NULL, NULL FROM businesses_active UNION ALL SELECT NULL, name, locality, state, CASE WHEN isnan(founded) THEN NULL ELSE CAST(founded AS VARCHAR) END, size, industry, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, record_id, domain, country, employee_estimate, timezone('UTC', listed_at), timezone('UTC', ingested_at) FROM company_directory),
cs0 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, * EXCLUDE (city, state) FROM st),
cs AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM cs0)
SELECT c.company_id, c.name, c.city, c.state, c.founded, c.size, c.industry, c.employees, c.website, c.business_id, c.business_name, c.naics_code, c.status, c.registered_on, c.updated_at, c.description, c.record_id, c.domain, c.country, c.employee_estimate, c.listed_at, c.ingested_at, s.date, s.hpi_index, s.RegionID, s.SizeRank, s.RegionName, s.RegionType, s.StateName, s.price FROM cs c LEFT JOIN snap s ON c.city IS NOT DISTINCT FROM s.city AND c.state IS NOT DISTINCT FROM s.state
