SELECT ai_adoption_stage AS stage, count(*) AS responses,
       row_number() OVER (ORDER BY count(*) DESC, ai_adoption_stage)::INTEGER AS rank
FROM survey_responses WHERE ai_adoption_stage IS NOT NULL GROUP BY ai_adoption_stage
