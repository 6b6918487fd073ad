-- metro_lead_lag: DuckDB statement of what the query returns, over the raw tables as views.
WITH panel AS (
  SELECT DISTINCT cbsa_code, CAST(yq[1:4] AS INT) * 4 + CAST(yq[6:6] AS INT) AS q,
    CASE WHEN isfinite(firms_founded_yoy) THEN firms_founded_yoy END AS x, CASE WHEN isfinite(fhfa_yoy) THEN fhfa_yoy END AS y
  FROM metro_quarterly WHERE year >= 2010 AND regexp_full_match(yq, '[0-9]{4}Q[1-4]')),
pairs AS (
  SELECT m.cbsa_code, lag, a.x, b.y
  FROM (SELECT DISTINCT cbsa_code FROM panel) m CROSS JOIN range(-8, 9) t(lag)
  LEFT JOIN panel a ON a.cbsa_code = m.cbsa_code AND a.x IS NOT NULL
  LEFT JOIN panel b ON b.cbsa_code = a.cbsa_code AND b.q = a.q + lag AND b.y IS NOT NULL),
found AS (
  SELECT cbsa_code, lag, count(y) AS pairs,
    CASE WHEN count(y) >= 8 AND min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL) AND min(y) < max(y)
      THEN greatest(-1.0, least(1.0, corr(x, y))) END AS correlation
  FROM pairs GROUP BY cbsa_code, lag)
SELECT cbsa_code, CAST(lag AS INT) AS lag, pairs, correlation,
  correlation IS NOT NULL AND row_number() OVER (
    PARTITION BY cbsa_code ORDER BY round(correlation, 9) DESC NULLS LAST, abs(lag), lag DESC) = 1 AS is_best
FROM found
