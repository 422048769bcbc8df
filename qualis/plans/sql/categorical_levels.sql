WITH long AS (
    UNPIVOT (SELECT country, region, industry, company_size, quarter, ai_adoption_stage, ai_primary_tool, ai_use_case, company_age_group, data_privacy_level, ai_ethics_committee, survey_source, data_collection_method FROM survey_responses) ON COLUMNS(*) INTO NAME column_name VALUE level
)
SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INTEGER AS level_index
FROM (SELECT DISTINCT column_name, level FROM long WHERE level IS NOT NULL)
