WITH v AS (
    SELECT * FROM survey_responses
    WHERE NOT (coalesce(years_using_ai > company_age, false)
               OR coalesce(num_employees <= 0, false)
               OR coalesce(annual_revenue_usd_millions <= 0, false))
)
SELECT 'ai_maturity_score' AS column_name, median(ai_maturity_score) AS median_value,
       count_if(ai_maturity_score IS NULL OR isnan(ai_maturity_score))::BIGINT AS filled FROM v
UNION ALL
SELECT 'employee_satisfaction_score', median(employee_satisfaction_score),
       count_if(employee_satisfaction_score IS NULL OR isnan(employee_satisfaction_score))::BIGINT FROM v
UNION ALL
SELECT 'customer_satisfaction', median(customer_satisfaction),
       count_if(customer_satisfaction IS NULL OR isnan(customer_satisfaction))::BIGINT FROM v
