-- region_median_index: DuckDB statement of what the query returns, over the raw tables as views.
WITH rv AS (SELECT r.region, CASE WHEN regexp_full_match(regexp_replace(c.hpi_index, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(c.hpi_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM company_housing c JOIN state_regions r ON r.state = c.state),
rr AS (SELECT * FROM rv WHERE v IS NOT NULL),
m AS (SELECT region, quantile_cont(v, 0.5) AS median, count(*) AS n FROM rr GROUP BY region)
SELECT CAST(row_number() OVER (ORDER BY median DESC, region) AS INTEGER) AS position, region, median, n FROM m
