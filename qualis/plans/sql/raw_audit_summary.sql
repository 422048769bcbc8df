SELECT count(*) AS row_count,
       (SELECT count(*) FROM (DESCRIBE survey_responses)) AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS duplicate_rows,
       count(*) - count(DISTINCT response_id) AS duplicate_ids,
       count(*) - (SELECT count(*) FROM survey_responses WHERE COLUMNS(*) IS NOT NULL) AS rows_with_missing,
       count_if(coalesce(years_using_ai > company_age, false) OR coalesce(num_employees <= 0, false)
                OR coalesce(annual_revenue_usd_millions <= 0, false))::BIGINT AS rule_violation_rows,
       count_if(coalesce((num_employees <> 0 AND abs(annual_revenue_usd_millions * 1e6 * ai_budget_percentage / 100
                                                     / num_employees - ai_investment_per_employee) > 1.0)
                         OR (num_employees = 0 AND annual_revenue_usd_millions * ai_budget_percentage <> 0
                             AND ai_investment_per_employee IS NOT NULL), false))::BIGINT AS investment_mismatches
FROM survey_responses
