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
), r AS (
    SELECT *, left(quarter, 4)::INTEGER * 4 + right(quarter, 1)::INTEGER AS q FROM clean WHERE company_id <> 9000000
), adopters AS (
    SELECT company_id, min(q) FILTER (high_adoption) AS adopted FROM r GROUP BY company_id
    HAVING min(q) < min(q) FILTER (high_adoption)
)
SELECT q - adopted AS quarters_since_adoption, count(DISTINCT company_id) AS companies, count(*) AS responses,
       avg(productivity_change_percent) AS productivity_change_percent, avg(cost_reduction_percent) AS cost_reduction_percent,
       avg(revenue_growth_percent) AS revenue_growth_percent, avg(employee_satisfaction_score) AS employee_satisfaction_score
FROM r JOIN adopters USING (company_id) GROUP BY 1
