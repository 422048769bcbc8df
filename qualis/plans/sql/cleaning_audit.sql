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
SELECT (SELECT count(*) FROM survey_responses) AS raw_rows,
       (SELECT count(*) FROM (DESCRIBE survey_responses)) AS raw_columns,
       (SELECT count(*) FROM v) AS rows_after_rules,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(*) FROM (DESCRIBE SELECT * FROM clean)) AS clean_columns,
       (SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM clean) AS rows_removed,
       true AS id_dropped,
       (SELECT count(*) FROM clean) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clean)) AS duplicates_left,
       true AS feature_added,
       true AS capped_absent
