-- growth_segments: DuckDB statement of what the query returns, over the raw tables as views.
SELECT company_id, city_y AS city, datediff('day', earliest_housing_date, latest_housing_date) / 365.25 AS years_elapsed, 100.0 AS start_index, 100 + pct_change AS end_index FROM company_housing ORDER BY company_id LIMIT 10
