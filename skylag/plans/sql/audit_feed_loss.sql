WITH sent AS (SELECT flight_date, line, count(*) AS copies FROM file_lines GROUP BY ALL),
received AS (SELECT flight_date, line, count(DISTINCT msg_id) AS copies FROM feed_lines GROUP BY ALL),
texts AS (
    SELECT flight_date, coalesce(sent.copies, 0) AS f, coalesce(received.copies, 0) AS m
    FROM sent FULL JOIN received USING (flight_date, line)
)
SELECT flight_date, sum(f)::BIGINT AS file_lines, sum(m)::BIGINT AS messages,
    sum(greatest(f - m, 0))::BIGINT AS missing, sum(greatest(m - f, 0))::BIGINT AS surplus
FROM texts
WHERE flight_date IS NOT NULL
GROUP BY flight_date
HAVING sum(f) > 0
