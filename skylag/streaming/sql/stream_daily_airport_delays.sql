SELECT origin, flight_date, count(*) AS total, sum(dep_delay)::BIGINT AS depdelay, avg(dep_delay) AS depdelayavg
FROM feed_lines
WHERE field_count >= 12 AND make_timestamp(epoch_us(logged_at))::DATE - flight_date <= 3
GROUP BY ALL
