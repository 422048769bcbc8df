WITH long AS (
    UNPIVOT (SELECT country, region, industry, company_size, quarter, ai_adoption_stage, ai_primary_tool, ai_use_case, company_age_group, data_privacy_level, ai_ethics_committee, survey_source, data_collection_method FROM survey_responses) ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS responses, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
