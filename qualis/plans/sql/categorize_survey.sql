SELECT * REPLACE (
    CASE WHEN quarter IS NOT NULL THEN dense_rank() OVER (ORDER BY quarter NULLS LAST) - 1 END::INTEGER AS quarter,
    CASE WHEN country IS NOT NULL THEN dense_rank() OVER (ORDER BY country NULLS LAST) - 1 END::INTEGER AS country,
    CASE WHEN region IS NOT NULL THEN dense_rank() OVER (ORDER BY region NULLS LAST) - 1 END::INTEGER AS region,
    CASE WHEN industry IS NOT NULL THEN dense_rank() OVER (ORDER BY industry NULLS LAST) - 1 END::INTEGER AS industry,
    CASE WHEN company_size IS NOT NULL THEN dense_rank() OVER (ORDER BY company_size NULLS LAST) - 1 END::INTEGER AS company_size,
    CASE WHEN company_age_group IS NOT NULL THEN dense_rank() OVER (ORDER BY company_age_group NULLS LAST) - 1 END::INTEGER AS company_age_group,
    CASE WHEN ai_adoption_stage IS NOT NULL THEN dense_rank() OVER (ORDER BY ai_adoption_stage NULLS LAST) - 1 END::INTEGER AS ai_adoption_stage,
    CASE WHEN ai_primary_tool IS NOT NULL THEN dense_rank() OVER (ORDER BY ai_primary_tool NULLS LAST) - 1 END::INTEGER AS ai_primary_tool,
    CASE WHEN ai_use_case IS NOT NULL THEN dense_rank() OVER (ORDER BY ai_use_case NULLS LAST) - 1 END::INTEGER AS ai_use_case,
    CASE WHEN data_privacy_level IS NOT NULL THEN dense_rank() OVER (ORDER BY data_privacy_level NULLS LAST) - 1 END::INTEGER AS data_privacy_level,
    CASE WHEN ai_ethics_committee IS NOT NULL THEN dense_rank() OVER (ORDER BY ai_ethics_committee NULLS LAST) - 1 END::INTEGER AS ai_ethics_committee,
    CASE WHEN survey_source IS NOT NULL THEN dense_rank() OVER (ORDER BY survey_source NULLS LAST) - 1 END::INTEGER AS survey_source,
    CASE WHEN data_collection_method IS NOT NULL THEN dense_rank() OVER (ORDER BY data_collection_method NULLS LAST) - 1 END::INTEGER AS data_collection_method)
FROM survey_responses
