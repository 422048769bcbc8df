SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE survey_responses)) AS column_count FROM survey_responses
