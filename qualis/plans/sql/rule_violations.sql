SELECT response_id, company_id, company_age, years_using_ai, ai_adoption_rate, ai_adoption_stage,
       coalesce(years_using_ai > company_age, false) AS age_rule,
       coalesce(num_employees <= 0, false) AS employees_rule,
       coalesce(annual_revenue_usd_millions <= 0, false) AS revenue_rule
FROM survey_responses
WHERE coalesce(years_using_ai > company_age, false) OR coalesce(num_employees <= 0, false)
   OR coalesce(annual_revenue_usd_millions <= 0, false)
