-- metro_firm_formation: DuckDB statement of what the query returns, over the raw tables as views.
WITH st AS (SELECT company_id, name, city, state, founded, size, industry, employees, website, NULL::BIGINT AS business_id, NULL AS business_name, NULL AS naics_code, NULL AS status, NULL::DATE AS registered_on, NULL::TIMESTAMP AS updated_at, NULL AS description, NULL::BIGINT AS record_id, NULL AS domain, NULL AS country, NULL::BIGINT AS employee_estimate, NULL::TIMESTAMP AS listed_at, NULL::TIMESTAMP AS ingested_at FROM companies_major UNION ALL SELECT NULL, NULL, city, state, founded, NULL, industry, NULL, NULL, business_id, business_name, naics_code, status, registered_on, timezone('UTC', updated_at), description, NULL, NULL, NULL, NULL, NULL, NULL FROM businesses_active UNION ALL SELECT NULL, name, locality, state, CASE WHEN isnan(founded) THEN NULL ELSE CAST(founded AS VARCHAR) END, size, industry, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, record_id, domain, country, employee_estimate, timezone('UTC', listed_at), timezone('UTC', ingested_at) FROM company_directory),
cs0 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, * EXCLUDE (city, state) FROM st),
cs AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM cs0),
xr0 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, cbsa_code FROM metro_cities),
xr AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM xr0),
cmx AS (SELECT x.cbsa_code, c.founded, c.industry FROM cs c JOIN xr x ON c.city = x.city AND c.state = x.state),
fy AS (SELECT cbsa_code, CASE WHEN regexp_full_match(regexp_replace(founded, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(founded, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS f, industry FROM cmx),
per AS (SELECT cbsa_code, CAST(f AS INTEGER) AS year, industry, count(*) AS n FROM fy WHERE f IS NOT NULL AND f = floor(f) AND industry IS NOT NULL GROUP BY ALL),
py AS (SELECT cbsa_code, year, sum(n)::BIGINT AS firms, count(*) AS industry_count, max(n) / sum(n) AS top_industry_share FROM per GROUP BY ALL)
SELECT a.cbsa_code, a.year, a.firms, a.industry_count, a.top_industry_share, CASE WHEN b.firms IS NULL OR b.firms = 0 THEN NULL ELSE a.firms::DOUBLE / b.firms - 1 END AS firms_founded_yoy FROM py a LEFT JOIN py b ON a.cbsa_code = b.cbsa_code AND b.year = a.year - 1
