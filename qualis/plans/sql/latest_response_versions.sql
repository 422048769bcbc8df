SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY response_id
        ORDER BY received_at DESC NULLS LAST,
                 company_id DESC NULLS LAST,
                 quarter DESC NULLS LAST,
                 survey_date DESC NULLS LAST,
                 country DESC NULLS LAST,
                 region DESC NULLS LAST,
                 industry DESC NULLS LAST,
                 company_size DESC NULLS LAST,
                 company_age DESC NULLS LAST,
                 company_age_group DESC NULLS LAST,
                 num_employees DESC NULLS LAST,
                 annual_revenue_usd_millions DESC NULLS LAST,
                 ai_adoption_stage DESC NULLS LAST,
                 ai_adoption_rate DESC NULLS LAST,
                 ai_maturity_score DESC NULLS LAST,
                 years_using_ai DESC NULLS LAST,
                 ai_primary_tool DESC NULLS LAST,
                 ai_use_case DESC NULLS LAST,
                 ai_budget_percentage DESC NULLS LAST,
                 ai_investment_per_employee DESC NULLS LAST,
                 ai_training_hours DESC NULLS LAST,
                 ai_projects_active DESC NULLS LAST,
                 ai_vendor_count DESC NULLS LAST,
                 ai_failure_rate DESC NULLS LAST,
                 ai_incidents_reported DESC NULLS LAST,
                 has_ai_strategy DESC NULLS LAST,
                 data_privacy_level DESC NULLS LAST,
                 ai_ethics_committee DESC NULLS LAST,
                 regulatory_pressure_score DESC NULLS LAST,
                 data_quality_score DESC NULLS LAST,
                 productivity_change_percent DESC NULLS LAST,
                 revenue_growth_percent DESC NULLS LAST,
                 cost_reduction_percent DESC NULLS LAST,
                 jobs_displaced DESC NULLS LAST,
                 jobs_created DESC NULLS LAST,
                 reskilling_budget_usd DESC NULLS LAST,
                 remote_work_percent DESC NULLS LAST,
                 employee_satisfaction_score DESC NULLS LAST,
                 customer_satisfaction DESC NULLS LAST,
                 survey_source DESC NULLS LAST,
                 data_collection_method DESC NULLS LAST,
                 respondent_notes DESC NULLS LAST) AS rn
    FROM survey_responses
) WHERE rn = 1
