WITH m AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM survey_responses)
    ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing, row_number() OVER (ORDER BY missing DESC, column_name)::INTEGER AS rank
FROM m WHERE missing > 0
