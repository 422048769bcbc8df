WITH v AS (
    SELECT *, CASE WHEN num_employees = 0 THEN NULL
                   ELSE annual_revenue_usd_millions * 1e6 / num_employees END AS revenue_per_employee
    FROM survey_responses
    WHERE NOT (coalesce(years_using_ai > company_age, false)
               OR coalesce(num_employees <= 0, false)
               OR coalesce(annual_revenue_usd_millions <= 0, false))
), m AS (
    SELECT median(ai_maturity_score) AS m1, median(employee_satisfaction_score) AS m2,
           median(customer_satisfaction) AS m3
    FROM v
), clean AS (
    SELECT DISTINCT v.* EXCLUDE (response_id) REPLACE (
               coalesce(v.ai_maturity_score, m.m1) AS ai_maturity_score,
               coalesce(v.employee_satisfaction_score, m.m2) AS employee_satisfaction_score,
               coalesce(v.customer_satisfaction, m.m3) AS customer_satisfaction),
           coalesce(v.ai_adoption_stage IN ('partial', 'full'), false) AS high_adoption
    FROM v, m
)
SELECT 'num_employees' AS column_name,
       (SELECT min(num_employees)::DOUBLE FROM survey_responses) AS raw_min, (SELECT max(num_employees)::DOUBLE FROM survey_responses) AS raw_max,
       (SELECT min(num_employees)::DOUBLE FROM clean) AS clean_min, (SELECT max(num_employees)::DOUBLE FROM clean) AS clean_max
UNION ALL
SELECT 'annual_revenue_usd_millions',
       (SELECT min(annual_revenue_usd_millions) FROM survey_responses), (SELECT max(annual_revenue_usd_millions) FROM survey_responses),
       (SELECT min(annual_revenue_usd_millions) FROM clean), (SELECT max(annual_revenue_usd_millions) FROM clean)
UNION ALL
SELECT 'ai_adoption_rate',
       (SELECT min(ai_adoption_rate) FROM survey_responses), (SELECT max(ai_adoption_rate) FROM survey_responses),
       (SELECT min(ai_adoption_rate) FROM clean), (SELECT max(ai_adoption_rate) FROM clean)
