WITH f AS (
    SELECT lang, count(n_chars) AS count, quantile_cont(n_chars::DOUBLE, 0.25) AS q1, quantile_cont(n_chars::DOUBLE, 0.75) AS q3
    FROM documents WHERE lang IS NOT NULL GROUP BY lang
)
SELECT f.lang, any_value(f.count) AS count, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(q1 - 1.5 * (q3 - q1)) AS lower, any_value(q3 + 1.5 * (q3 - q1)) AS upper,
       count_if(d.n_chars < q1 - 1.5 * (q3 - q1) OR d.n_chars > q3 + 1.5 * (q3 - q1))::BIGINT AS flagged
FROM f JOIN documents d ON d.lang = f.lang GROUP BY f.lang
