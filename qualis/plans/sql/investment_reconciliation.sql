WITH x AS (
    SELECT annual_revenue_usd_millions * 1e6 * ai_budget_percentage / 100 AS num, num_employees AS den,
           ai_investment_per_employee AS rep
    FROM survey_responses
)
SELECT count_if(coalesce((den <> 0 AND abs(num / den - rep) > 1.0) OR (den = 0 AND num <> 0 AND rep IS NOT NULL), false))::BIGINT AS mismatches,
       count_if(coalesce(den = 0 AND num <> 0 AND rep IS NOT NULL, false))::BIGINT AS zero_divisor_mismatches,
       count(*) AS row_count
FROM x
