-- incremental_panel_upsert: DuckDB statement of what the query returns, over the raw tables as views.
SELECT DISTINCT ON (cbsa_code, yq) * FROM metro_quarterly
