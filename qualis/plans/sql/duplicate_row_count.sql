SELECT (SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS duplicate_rows
