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
, cols AS (
    SELECT * FROM (VALUES (0, 'ai_adoption_rate'), (1, 'ai_maturity_score'), (2, 'ai_training_hours'),
                          (3, 'ai_budget_percentage'), (4, 'productivity_change_percent'),
                          (5, 'employee_satisfaction_score'), (6, 'revenue_growth_percent')) t(i, c)
), long AS (
    SELECT row_number() OVER () AS rid, * FROM (SELECT ai_adoption_rate, ai_maturity_score, ai_training_hours, ai_budget_percentage,
                  productivity_change_percent, employee_satisfaction_score, revenue_growth_percent FROM clean)
), u AS (
    UNPIVOT long ON COLUMNS(* EXCLUDE (rid)) INTO NAME c VALUE v
), pairs AS (
    SELECT a.i AS i, b.i AS j, a.c AS col_a, b.c AS col_b, corr(y.v, x.v) AS r
    FROM cols a JOIN cols b ON a.i < b.i
    JOIN u x ON x.c = a.c JOIN u y ON y.c = b.c AND y.rid = x.rid
    GROUP BY a.i, b.i, a.c, b.c
)
SELECT col_a, col_b, r FROM pairs WHERE r IS NOT NULL AND NOT isnan(r)
ORDER BY abs(r) DESC, i, j LIMIT 1
