WITH r AS (
    SELECT company_id, CAST(substr(quarter, 1, 4) AS INTEGER) * 4 + CAST(substr(quarter, 7, 1) AS INTEGER) - 1 AS qi,
           ai_adoption_stage AS s,
           row_number() OVER (PARTITION BY company_id, quarter
                              ORDER BY received_at DESC NULLS LAST, ai_adoption_stage DESC NULLS LAST) AS rn
    FROM survey_responses
    WHERE company_id <> 9000000 AND regexp_full_match(quarter, '\d{4}-Q[1-4]')
), q AS (SELECT company_id, qi, s FROM r WHERE rn = 1
), steps AS (
    SELECT company_id, qi, s, lag(qi) OVER w AS pq, lag(s) OVER w AS ps
    FROM q WINDOW w AS (PARTITION BY company_id ORDER BY qi)
)
SELECT ps AS from_stage, s AS to_stage, count(*) AS transitions, count(DISTINCT company_id) AS companies
FROM steps WHERE pq = qi - 1 AND ps IS NOT NULL AND s IS NOT NULL
GROUP BY ps, s
