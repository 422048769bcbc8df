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
, p AS (
    SELECT ai_adoption_stage AS stage, avg(ai_maturity_score) AS ai_maturity_score, avg(ai_training_hours) AS ai_training_hours,
           avg(productivity_change_percent) AS productivity_change_percent,
           avg(employee_satisfaction_score) AS employee_satisfaction_score, avg(cost_reduction_percent) AS cost_reduction_percent
    FROM clean WHERE ai_adoption_stage IS NOT NULL GROUP BY 1
), long AS (
    UNPIVOT p ON COLUMNS(* EXCLUDE (stage)) INTO NAME measure VALUE stage_mean
)
SELECT stage, measure, stage_mean,
       CASE WHEN stddev_samp(stage_mean) OVER (PARTITION BY measure) > 0
            THEN (stage_mean - avg(stage_mean) OVER (PARTITION BY measure)) / stddev_samp(stage_mean) OVER (PARTITION BY measure)
       END AS z
FROM long
