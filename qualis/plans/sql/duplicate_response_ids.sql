SELECT response_id, sum(n)::BIGINT AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM survey_responses GROUP BY ALL)
GROUP BY response_id HAVING sum(n) > 1
