-- region_box_stats: DuckDB statement of what the query returns, over the raw tables as views.
WITH rv AS (SELECT r.region, CASE WHEN regexp_full_match(regexp_replace(c.hpi_index, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(c.hpi_index, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM company_housing c JOIN state_regions r ON r.state = c.state),
rr AS (SELECT * FROM rv WHERE v IS NOT NULL),
qs AS (SELECT region, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM rr GROUP BY region),
wh AS (SELECT q.region, q.n, q.q1, q.median, q.q3, least(q.q1, min(r.v) FILTER (WHERE r.v >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_lo, greatest(q.q3, max(r.v) FILTER (WHERE r.v <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_hi FROM qs q JOIN rr r USING (region) GROUP BY q.region, q.n, q.q1, q.median, q.q3)
SELECT CAST(row_number() OVER (ORDER BY median DESC, region) AS INTEGER) AS position, region, n, q1, median, q3, whisker_lo, whisker_hi FROM wh
