-- company_size_normalization: DuckDB statement of what the query returns, over the raw tables as views.
WITH s AS (SELECT 'companies_major' AS source, size AS raw_size FROM companies_major UNION ALL SELECT 'company_directory', size FROM company_directory UNION ALL SELECT 'company_housing', size FROM company_housing),
l AS (SELECT source, raw_size, count(*) AS rows, upper(regexp_replace(raw_size, '\s+', '', 'g')) AS c FROM s GROUP BY source, raw_size),
b AS (SELECT *, CASE WHEN c IN ('1-10', '11-50', '51-200', '201-500', '501-1000', '1K-5K', '5K-10K', '10K+') THEN c WHEN c = '10001+' THEN '10K+' WHEN c = 'SELF-EMPLOYED' THEN '1-10' END AS size_band FROM l)
SELECT source, raw_size, size_band, rows, coalesce(size_band IS NOT NULL AND size_band <> raw_size, false) AS recovered FROM b
