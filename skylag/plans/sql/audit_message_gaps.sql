WITH neighbours AS (
    SELECT *, lead(msg_id) OVER (ORDER BY msg_id) AS next_id, lead(logged_at) OVER (ORDER BY msg_id) AS next_at
    FROM (SELECT DISTINCT msg_id, logged_at FROM flight_feed)
)
SELECT msg_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - msg_id - 1 AS missing,
    logged_at AS logged_before, next_at AS logged_after
FROM neighbours
WHERE next_id - 1 > msg_id
