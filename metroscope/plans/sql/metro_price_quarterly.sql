-- metro_price_quarterly: DuckDB statement of what the query returns, over the raw tables as views.
WITH lp AS (SELECT RegionID, SizeRank, RegionName, RegionType, StateName, strptime(substr(m, 3), '%Y_%m_%d')::DATE AS date, CASE WHEN isnan(v) THEN NULL ELSE v END AS price FROM region_prices UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('^p_')))),
lv AS (SELECT RegionID, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, avg(price) AS price_q, count(*) AS months FROM lp WHERE price IS NOT NULL GROUP BY ALL),
mraw AS (SELECT RegionID, string_split(RegionName, ', ')[1] AS c, coalesce(string_split(RegionName, ', ')[2], StateName) AS s FROM region_prices WHERE RegionType = 'msa'),
msa0 AS (SELECT replace(regexp_replace(c, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS state, RegionID FROM mraw),
msa AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM msa0),
pc00 AS (SELECT replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '.', '') AS _c, upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state, cbsa_code FROM (SELECT * FROM metro_cities WHERE is_principal)),
pc0 AS (SELECT CASE WHEN _c IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(_c) + 1), lambda i: CASE WHEN regexp_matches(_c[i], '\p{L}') AND (i = 1 OR NOT regexp_matches(_c[i - 1], '\p{L}')) THEN upper(_c[i]) ELSE lower(_c[i]) END), '') END AS city, * EXCLUDE (_c) FROM pc00),
pc AS (SELECT DISTINCT city, state, cbsa_code FROM pc0),
rm AS (SELECT m.RegionID, p.cbsa_code FROM msa m JOIN pc p ON m.city = p.city AND m.state = p.state),
mp AS (SELECT r.cbsa_code, l.year, l.quarter, avg(l.price_q) AS zillow_price_q FROM lv l JOIN rm r USING (RegionID) GROUP BY ALL)
SELECT a.cbsa_code, a.year, a.quarter, a.zillow_price_q, CASE WHEN b.zillow_price_q IS NULL OR b.zillow_price_q = 0 THEN NULL ELSE a.zillow_price_q / b.zillow_price_q - 1 END AS zillow_yoy FROM mp a LEFT JOIN mp b ON a.cbsa_code = b.cbsa_code AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 4
