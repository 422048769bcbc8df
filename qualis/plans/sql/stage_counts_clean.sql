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
, lv AS (SELECT DISTINCT ai_adoption_stage AS stage FROM survey_responses WHERE ai_adoption_stage IS NOT NULL),
c AS (SELECT ai_adoption_stage AS stage, count(*) AS n FROM clean GROUP BY 1)
SELECT lv.stage,
       CASE lv.stage WHEN 'none' THEN 'No adoption' WHEN 'pilot' THEN 'Pilot'
                     WHEN 'partial' THEN 'Partial rollout' WHEN 'full' THEN 'Fully scaled' END AS display_name,
       coalesce(c.n, 0) AS responses,
       row_number() OVER (ORDER BY coalesce(c.n, 0) DESC, lv.stage)::INTEGER AS rank
FROM lv LEFT JOIN c USING (stage)
