-- price_drawdowns: DuckDB statement of what the query returns, over the raw tables as views.
WITH prices AS (
  SELECT RegionID, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, v AS price
  FROM (SELECT RegionID, COLUMNS('^p_') FROM region_prices) UNPIVOT (v FOR m IN (COLUMNS('^p_')))
  WHERE isfinite(v) AND v > 0),
falls AS (
  SELECT b.RegionID, b.date, b.price, max(a.price) AS peak, b.price / max(a.price) - 1 AS fall
  FROM prices b JOIN prices a ON a.RegionID = b.RegionID AND a.date <= b.date GROUP BY b.RegionID, b.date, b.price),
lowest AS (
  SELECT RegionID, min(fall) AS drawdown, arg_min({'d': date, 'p': peak}, (round(fall, 9), date)) FILTER (WHERE fall < 0) AS low
  FROM falls GROUP BY RegionID)
SELECT RegionID, drawdown,
  (SELECT max(p.date) FROM prices p WHERE p.RegionID = l.RegionID AND p.date < l.low.d AND p.price = l.low.p) AS peak_date,
  l.low.d AS trough_date,
  (SELECT min(p.date) FROM prices p WHERE p.RegionID = l.RegionID AND p.date > l.low.d AND p.price >= l.low.p) AS recovered_date
FROM lowest l
