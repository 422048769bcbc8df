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
, obs AS (SELECT company_size, high_adoption, count(*) AS n FROM clean WHERE company_size IS NOT NULL GROUP BY ALL),
grid AS (SELECT s.company_size, f.high_adoption, coalesce(o.n, 0) AS observed
         FROM (SELECT DISTINCT company_size FROM obs) s CROSS JOIN (SELECT DISTINCT high_adoption FROM obs) f
         LEFT JOIN obs o USING (company_size, high_adoption))
SELECT company_size, high_adoption, observed,
       (sum(observed) OVER (PARTITION BY company_size)) * (sum(observed) OVER (PARTITION BY high_adoption))
         / sum(observed) OVER () AS expected
FROM grid
