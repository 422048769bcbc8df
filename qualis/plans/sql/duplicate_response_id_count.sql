SELECT count(*) - count(DISTINCT response_id) AS duplicate_ids FROM survey_responses
