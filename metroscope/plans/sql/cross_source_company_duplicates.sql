-- cross_source_company_duplicates: DuckDB statement of what the query returns, over the raw tables as views.
WITH d0 AS (SELECT 'companies_major' AS source, name AS n, city AS c, state AS s FROM companies_major UNION ALL SELECT 'businesses_active', business_name, city, state FROM businesses_active UNION ALL SELECT 'company_directory', name, locality, state FROM company_directory),
dk0 AS (SELECT replace(regexp_replace(c, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS state, source, lower(regexp_replace(regexp_replace(n, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name_key FROM d0),
dk AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM dk0)
SELECT name_key, city, state, list_sort(list_distinct(list(source))) AS sources, count(*) AS rows FROM dk WHERE name_key IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL GROUP BY ALL HAVING count(DISTINCT source) >= 2
