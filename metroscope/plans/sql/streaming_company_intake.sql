-- streaming_company_intake: DuckDB statement of what the query returns, over the raw tables as views.
SELECT DISTINCT ON (record_id) record_id, name, domain, CASE WHEN isnan(founded) THEN NULL ELSE founded END AS founded, industry, size, locality, state, country, employee_estimate, timezone('UTC', listed_at) AS listed_at, timezone('UTC', ingested_at) AS ingested_at FROM company_directory
