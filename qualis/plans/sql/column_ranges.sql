SELECT 'num_employees' AS column_name, min(num_employees)::DOUBLE AS min_value, max(num_employees)::DOUBLE AS max_value FROM survey_responses
UNION ALL SELECT 'annual_revenue_usd_millions', min(annual_revenue_usd_millions), max(annual_revenue_usd_millions) FROM survey_responses
UNION ALL SELECT 'ai_adoption_rate', min(ai_adoption_rate), max(ai_adoption_rate) FROM survey_responses
UNION ALL SELECT 'ai_maturity_score', min(ai_maturity_score), max(ai_maturity_score) FROM survey_responses
