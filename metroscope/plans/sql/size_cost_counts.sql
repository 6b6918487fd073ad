-- size_cost_counts: DuckDB statement of what the query returns, over the raw tables as views.
WITH cp AS (SELECT size, CASE WHEN regexp_full_match(regexp_replace(hpi_index, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(hpi_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS idx FROM company_housing),
kept AS (SELECT size, CAST(floor(idx / 50) * 50 AS BIGINT) AS hpi_bin FROM cp WHERE idx IS NOT NULL AND size IN ('51-200', '201-500', '1K-5K', '5K-10K', '10K+')),
cnt AS (SELECT hpi_bin, size, count(*) AS n FROM kept GROUP BY ALL),
grid AS (SELECT b.hpi_bin, s.size, coalesce(c.n, 0) AS companies FROM (SELECT DISTINCT hpi_bin FROM kept) b CROSS JOIN (SELECT DISTINCT size FROM kept) s LEFT JOIN cnt c ON c.hpi_bin = b.hpi_bin AND c.size = s.size)
SELECT hpi_bin, size, CAST(companies AS BIGINT) AS companies FROM grid
