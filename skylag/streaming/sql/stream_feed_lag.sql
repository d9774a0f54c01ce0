WITH deliveries AS (
    SELECT msg_id, make_timestamp(epoch_us(logged_at)) AS utc, utc::DATE - flight_date AS lag_days FROM feed_lines
)
SELECT date_trunc('hour', utc) AT TIME ZONE 'UTC' AS hour_start, count(*) AS deliveries,
    count(DISTINCT msg_id) AS messages, count(lag_days) AS dated, avg(lag_days) AS mean_lag_days,
    max(lag_days)::INT AS max_lag_days
FROM deliveries
GROUP BY ALL
