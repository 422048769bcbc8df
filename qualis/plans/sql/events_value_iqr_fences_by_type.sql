WITH f AS (
    SELECT event_type, count(value) AS count, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM events WHERE event_type IS NOT NULL GROUP BY event_type
)
SELECT f.event_type, any_value(f.count) AS count, any_value(q1) AS q1, any_value(q3) AS q3,
       any_value(q1 - 1.5 * (q3 - q1)) AS lower, any_value(q3 + 1.5 * (q3 - q1)) AS upper,
       count_if(e.value < q1 - 1.5 * (q3 - q1) OR e.value > q3 + 1.5 * (q3 - q1))::BIGINT AS flagged
FROM f JOIN events e ON e.event_type = f.event_type GROUP BY f.event_type
