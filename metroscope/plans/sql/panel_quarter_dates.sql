-- panel_quarter_dates: DuckDB statement of what the query returns, over the raw tables as views.
SELECT yq, CASE WHEN regexp_full_match(yq, '[0-9]{4}Q[1-4]') THEN CAST(substr(yq, 1, 4) AS INTEGER) END AS year, CASE WHEN regexp_full_match(yq, '[0-9]{4}Q[1-4]') THEN CAST(substr(yq, 6, 1) AS INTEGER) END AS quarter, CASE WHEN regexp_full_match(yq, '[0-9]{4}Q[1-4]') THEN make_date(CAST(substr(yq, 1, 4) AS INTEGER), 3 * CAST(substr(yq, 6, 1) AS INTEGER) - 2, 1) END AS quarter_start, count(*) AS rows FROM metro_quarterly WHERE yq IS NOT NULL GROUP BY yq
