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
, f AS (
    SELECT quantile_cont(annual_revenue_usd_millions, [0.25, 0.75]) AS r,
           quantile_cont(num_employees::DOUBLE, [0.25, 0.75]) AS e,
           quantile_cont(ai_investment_per_employee, [0.25, 0.75]) AS i
    FROM clean
)
SELECT count_if(coalesce(annual_revenue_usd_millions < r[1] - 1.5 * (r[2] - r[1])
                         OR annual_revenue_usd_millions > r[2] + 1.5 * (r[2] - r[1]), false)
             OR coalesce(num_employees < e[1] - 1.5 * (e[2] - e[1]) OR num_employees > e[2] + 1.5 * (e[2] - e[1]), false)
             OR coalesce(ai_investment_per_employee < i[1] - 1.5 * (i[2] - i[1])
                         OR ai_investment_per_employee > i[2] + 1.5 * (i[2] - i[1]), false))::BIGINT AS flagged_rows,
       count(*) AS clean_rows
FROM clean, f
