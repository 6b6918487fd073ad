-- metro_opportunity_report: DuckDB statement of what the query returns, over the raw tables as views.
WITH panel AS (SELECT cbsa_code, metro_name, year, yq, CASE WHEN isfinite(firms_founded_yoy) THEN firms_founded_yoy END AS firms_founded_yoy, CASE WHEN isfinite(industry_count_new) THEN industry_count_new END AS industry_count_new, CASE WHEN isfinite(top_industry_share_new) THEN top_industry_share_new END AS top_industry_share_new, CASE WHEN isfinite(fhfa_yoy) THEN fhfa_yoy END AS fhfa_yoy, CASE WHEN isfinite(zillow_yoy) THEN zillow_yoy END AS zillow_yoy, CASE WHEN isfinite(fhfa_index) THEN fhfa_index END AS fhfa_index, CASE WHEN isfinite(zillow_price_q) THEN zillow_price_q END AS zillow_price_q FROM metro_quarterly WHERE year >= 2010),
metrics AS (SELECT cbsa_code, avg(firms_founded_yoy) AS firms_founded_yoy, avg(industry_count_new) AS industry_count_new, avg(top_industry_share_new) AS top_industry_share_new, avg(fhfa_yoy) AS fhfa_yoy, avg(zillow_yoy) AS zillow_yoy, avg(fhfa_index) AS fhfa_index, avg(zillow_price_q) AS zillow_price_q, (min({'y': year, 'q': CASE WHEN regexp_full_match(yq, '[0-9]{4}Q[1-4]') THEN CAST(substr(yq, 6, 1) AS INTEGER) ELSE 9 END, 'n': metro_name}) FILTER (WHERE metro_name IS NOT NULL)).n AS metro_name FROM panel GROUP BY cbsa_code HAVING avg(firms_founded_yoy) IS NOT NULL OR avg(industry_count_new) IS NOT NULL OR avg(top_industry_share_new) IS NOT NULL OR avg(fhfa_yoy) IS NOT NULL OR avg(zillow_yoy) IS NOT NULL OR avg(fhfa_index) IS NOT NULL OR avg(zillow_price_q) IS NOT NULL),
comps AS (SELECT *, firms_founded_yoy AS company_growth, coalesce(industry_count_new, 0) AS industry_diversity, coalesce(fhfa_yoy, zillow_yoy) AS housing_price_growth, -coalesce(zillow_price_q, fhfa_index) AS housing_affordability FROM metrics),
bounds AS (SELECT min(company_growth) AS lo_company_growth, max(company_growth) AS hi_company_growth, min(industry_diversity) AS lo_industry_diversity, max(industry_diversity) AS hi_industry_diversity, min(housing_price_growth) AS lo_housing_price_growth, max(housing_price_growth) AS hi_housing_price_growth, min(housing_affordability) AS lo_housing_affordability, max(housing_affordability) AS hi_housing_affordability FROM comps),
scaled AS (SELECT comps.*, CASE WHEN lo_company_growth IS NULL OR lo_company_growth = hi_company_growth THEN company_growth ELSE (company_growth - lo_company_growth) / (hi_company_growth - lo_company_growth) END AS company_growth_n, CASE WHEN lo_industry_diversity IS NULL OR lo_industry_diversity = hi_industry_diversity THEN industry_diversity ELSE (industry_diversity - lo_industry_diversity) / (hi_industry_diversity - lo_industry_diversity) END AS industry_diversity_n, CASE WHEN lo_housing_price_growth IS NULL OR lo_housing_price_growth = hi_housing_price_growth THEN housing_price_growth ELSE (housing_price_growth - lo_housing_price_growth) / (hi_housing_price_growth - lo_housing_price_growth) END AS housing_price_growth_n, CASE WHEN lo_housing_affordability IS NULL OR lo_housing_affordability = hi_housing_affordability THEN housing_affordability ELSE (housing_affordability - lo_housing_affordability) / (hi_housing_affordability - lo_housing_affordability) END AS housing_affordability_n FROM comps CROSS JOIN bounds),
scored AS (SELECT *, 0.25 * company_growth_n + 0.25 * industry_diversity_n + 0.25 * housing_price_growth_n + 0.25 * housing_affordability_n AS composite_score FROM scaled),
corr AS (SELECT cbsa_code, count(*) FILTER (WHERE firms_founded_yoy IS NOT NULL AND fhfa_yoy IS NOT NULL) AS pairs, CASE WHEN count(*) FILTER (WHERE firms_founded_yoy IS NOT NULL AND fhfa_yoy IS NOT NULL) >= 8 AND min(firms_founded_yoy) FILTER (WHERE fhfa_yoy IS NOT NULL) < max(firms_founded_yoy) FILTER (WHERE fhfa_yoy IS NOT NULL) AND min(fhfa_yoy) FILTER (WHERE firms_founded_yoy IS NOT NULL) < max(fhfa_yoy) FILTER (WHERE firms_founded_yoy IS NOT NULL) THEN greatest(-1.0, least(1.0, corr(firms_founded_yoy, fhfa_yoy))) END AS firm_housing_corr FROM panel GROUP BY cbsa_code),
card AS (SELECT s.*, c.firm_housing_corr FROM scored s LEFT JOIN corr c USING (cbsa_code) WHERE s.composite_score IS NOT NULL)
SELECT cbsa_code, firms_founded_yoy, industry_count_new, top_industry_share_new, fhfa_yoy, zillow_yoy, fhfa_index, zillow_price_q, metro_name, company_growth, industry_diversity, housing_price_growth, housing_affordability, company_growth_n, industry_diversity_n, housing_price_growth_n, housing_affordability_n, composite_score, firm_housing_corr, CAST(rank() OVER (ORDER BY firm_housing_corr DESC NULLS LAST) AS BIGINT) AS corr_rank FROM card
