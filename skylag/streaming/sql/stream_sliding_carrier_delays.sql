WITH placed AS (
    SELECT carrier, arr_delay,
        time_bucket(INTERVAL 6 HOURS, make_timestamp(epoch_us(logged_at))) - to_hours(unnest([0, 6, 12, 18]))
            AS window_start
    FROM feed_lines
    WHERE field_count >= 9 AND origin <> 'Origin'
)
SELECT window_start AT TIME ZONE 'UTC' AS window_start, carrier, count(*) AS total, avg(arr_delay) AS delayavg
FROM placed
GROUP BY ALL
