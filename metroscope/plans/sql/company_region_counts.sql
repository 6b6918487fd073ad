-- company_region_counts: DuckDB statement of what the query returns, over the raw tables as views.
WITH s AS (SELECT state FROM companies_major UNION ALL SELECT state FROM businesses_active UNION ALL SELECT state FROM company_directory),
k AS (SELECT upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS st FROM s)
SELECT r.region, count(*) AS companies, count(DISTINCT k.st) AS states FROM k LEFT JOIN state_regions r ON r.state = k.st GROUP BY r.region
