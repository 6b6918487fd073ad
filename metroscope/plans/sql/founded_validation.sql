-- founded_validation: DuckDB statement of what the query returns, over the raw tables as views.
WITH t AS (SELECT 'companies_major' AS source, company_id AS source_id, founded AS raw FROM companies_major UNION ALL SELECT 'businesses_active', business_id, founded FROM businesses_active UNION ALL SELECT 'company_housing', company_id, founded FROM company_housing)
SELECT source, source_id, raw AS raw_founded FROM t WHERE raw IS NOT NULL AND regexp_replace(raw, '^\s+|\s+$', '', 'g') NOT IN ('', 'NA', 'N/A', 'n/a', 'nan', 'NaN', 'None', 'null', 'NULL') AND NOT regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') UNION ALL SELECT 'company_directory', record_id, CAST(founded AS VARCHAR) FROM company_directory WHERE founded IS NOT NULL AND NOT isnan(founded) AND NOT isfinite(founded)
