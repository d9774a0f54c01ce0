WITH reports AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY origin ORDER BY logged_at) + INTERVAL 2 HOURS AS apart
    FROM (SELECT DISTINCT msg_id, logged_at, origin, dep_delay FROM feed_lines WHERE origin <> 'Origin')
    WHERE dep_delay >= 60
),
numbered AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY origin ORDER BY logged_at) AS episode FROM reports)
SELECT origin, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS flights, max(dep_delay) AS worst_delay
FROM numbered
GROUP BY origin, episode
