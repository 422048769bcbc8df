SELECT 'age' AS rule, count_if(years_using_ai > company_age)::BIGINT AS violations FROM survey_responses
UNION ALL SELECT 'employees', count_if(num_employees <= 0)::BIGINT FROM survey_responses
UNION ALL SELECT 'revenue', count_if(annual_revenue_usd_millions <= 0)::BIGINT FROM survey_responses
UNION ALL SELECT 'any', count_if(coalesce(years_using_ai > company_age, false) OR coalesce(num_employees <= 0, false)
                                 OR coalesce(annual_revenue_usd_millions <= 0, false))::BIGINT FROM survey_responses
