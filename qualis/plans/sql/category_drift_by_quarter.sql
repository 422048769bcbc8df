WITH cells AS (
    SELECT quarter, column_name, value FROM survey_responses
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        country, region, industry, company_size, ai_adoption_stage, ai_primary_tool, ai_use_case, company_age_group,
        data_privacy_level, ai_ethics_committee, survey_source, data_collection_method))
), shares AS (
    SELECT column_name, quarter, value, count(*) / sum(count(*)) OVER (PARTITION BY column_name, quarter) AS share
    FROM cells GROUP BY column_name, quarter, value
), steps AS (
    SELECT quarter, lag(quarter) OVER (ORDER BY quarter) AS previous_quarter FROM (SELECT DISTINCT quarter FROM cells)
), pairs AS (  -- every value of a column in every step
    SELECT * FROM steps, (SELECT column_name, value, min(quarter) AS first_seen FROM cells GROUP BY ALL) WHERE previous_quarter IS NOT NULL
)
SELECT p.column_name, p.quarter, p.previous_quarter,
       sum(abs(coalesce(n.share, 0) - coalesce(o.share, 0))) / 2 AS distance,
       count(*) FILTER (p.value IS NOT NULL AND p.first_seen = p.quarter) AS new_values
FROM pairs p
LEFT JOIN shares n ON n.column_name = p.column_name AND n.quarter = p.quarter AND n.value IS NOT DISTINCT FROM p.value
LEFT JOIN shares o ON o.column_name = p.column_name AND o.quarter = p.previous_quarter AND o.value IS NOT DISTINCT FROM p.value
GROUP BY ALL
