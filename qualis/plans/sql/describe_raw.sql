WITH long AS (
    UNPIVOT (SELECT response_id::DOUBLE AS response_id,
            company_id::DOUBLE AS company_id,
            company_age::DOUBLE AS company_age,
            num_employees::DOUBLE AS num_employees,
            annual_revenue_usd_millions::DOUBLE AS annual_revenue_usd_millions,
            ai_adoption_rate::DOUBLE AS ai_adoption_rate,
            ai_maturity_score::DOUBLE AS ai_maturity_score,
            years_using_ai::DOUBLE AS years_using_ai,
            ai_budget_percentage::DOUBLE AS ai_budget_percentage,
            ai_investment_per_employee::DOUBLE AS ai_investment_per_employee,
            ai_training_hours::DOUBLE AS ai_training_hours,
            ai_projects_active::DOUBLE AS ai_projects_active,
            ai_vendor_count::DOUBLE AS ai_vendor_count,
            ai_failure_rate::DOUBLE AS ai_failure_rate,
            ai_incidents_reported::DOUBLE AS ai_incidents_reported,
            regulatory_pressure_score::DOUBLE AS regulatory_pressure_score,
            data_quality_score::DOUBLE AS data_quality_score,
            productivity_change_percent::DOUBLE AS productivity_change_percent,
            revenue_growth_percent::DOUBLE AS revenue_growth_percent,
            cost_reduction_percent::DOUBLE AS cost_reduction_percent,
            jobs_displaced::DOUBLE AS jobs_displaced,
            jobs_created::DOUBLE AS jobs_created,
            reskilling_budget_usd::DOUBLE AS reskilling_budget_usd,
            remote_work_percent::DOUBLE AS remote_work_percent,
            employee_satisfaction_score::DOUBLE AS employee_satisfaction_score,
            customer_satisfaction::DOUBLE AS customer_satisfaction
             FROM survey_responses)
    ON COLUMNS(*) INTO NAME column_name VALUE v
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
