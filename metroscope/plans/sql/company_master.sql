-- company_master: DuckDB statement of what the query returns, over the raw tables as views.
WITH st AS (SELECT 'companies_major' AS source, company_id, name, city, state, founded, size, industry, employees, website, NULL::BIGINT AS business_id, NULL AS business_name, NULL AS naics_code, NULL AS status, NULL::DATE AS registered_on, NULL::TIMESTAMP AS updated_at, NULL AS description, NULL::BIGINT AS record_id, NULL AS domain, NULL AS country, NULL::BIGINT AS employee_estimate, NULL::TIMESTAMP AS listed_at, NULL::TIMESTAMP AS ingested_at FROM companies_major UNION ALL SELECT 'businesses_active', NULL, NULL, city, state, founded, NULL, industry, NULL, NULL, business_id, business_name, naics_code, status, registered_on, timezone('UTC', updated_at), description, NULL, NULL, NULL, NULL, NULL, NULL FROM businesses_active UNION ALL SELECT 'company_directory', NULL, name, locality, state, CASE WHEN isnan(founded) THEN NULL ELSE CAST(founded AS VARCHAR) END, size, industry, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, record_id, domain, country, employee_estimate, timezone('UTC', listed_at), timezone('UTC', ingested_at) FROM company_directory),
cm0 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, * EXCLUDE (city, state) FROM st),
cm AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM cm0)
SELECT source, company_id, name, city, state, founded, size, industry, employees, website, business_id, business_name, naics_code, status, registered_on, updated_at, description, record_id, domain, country, employee_estimate, listed_at, ingested_at FROM cm
