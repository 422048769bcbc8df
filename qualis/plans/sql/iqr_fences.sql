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
, long AS (
    UNPIVOT (SELECT annual_revenue_usd_millions, num_employees::DOUBLE AS num_employees, ai_investment_per_employee FROM clean)
    ON COLUMNS(*) INTO NAME column_name VALUE v
), f AS (
    SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM long GROUP BY column_name
)
SELECT f.column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM long l WHERE l.column_name = f.column_name
          AND (l.v < f.q1 - 1.5 * (f.q3 - f.q1) OR l.v > f.q3 + 1.5 * (f.q3 - f.q1))) AS flagged
FROM f
