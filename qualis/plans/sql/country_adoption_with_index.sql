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
, r AS (
    SELECT country, count(*) AS responses, count_if(high_adoption)::BIGINT AS high_adoption_responses,
           count_if(high_adoption) / count(*) AS rate
    FROM clean WHERE country IS NOT NULL GROUP BY country
)
SELECT r.*, ci.country IS NOT NULL AS matched, ci.ai_readiness_index, ci.gdp_per_capita_usd
FROM r LEFT JOIN country_index ci ON ci.country = r.country
