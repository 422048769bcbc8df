WITH c AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM survey_responses) ON COLUMNS(*) INTO NAME column_name VALUE non_null
), t AS (
    SELECT column_name, column_index AS position, lower(data_type) AS data_type
    FROM duckdb_columns() WHERE table_name = 'survey_responses'
)
SELECT t.position::INTEGER AS position, t.column_name,
       CASE t.data_type WHEN 'varchar' THEN 'string' WHEN 'timestamp with time zone' THEN 'timestamp'
                        ELSE t.data_type END AS data_type,
       c.non_null
FROM t JOIN c USING (column_name)
