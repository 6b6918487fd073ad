-- current_business_status: DuckDB statement of what the query returns, over the raw tables as views.
WITH v AS (SELECT business_id, arg_max({'n': business_name, 'c': city, 's': state, 'f': founded, 'i': industry, 'st': status, 'u': timezone('UTC', updated_at)}, updated_at) AS r, count(*) AS versions, timezone('UTC', min(updated_at)) AS first_seen FROM businesses_active GROUP BY business_id)
SELECT business_id, r.n AS business_name, r.c AS city, r.s AS state, r.f AS founded, r.i AS industry, lower(regexp_replace(r.st, '^\s+|\s+$', '', 'g')) AS status, r.u AS updated_at, versions, first_seen FROM v
