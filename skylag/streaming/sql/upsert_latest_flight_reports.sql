SELECT flight_date, carrier, flight_no, origin, dest, dep_time, dep_delay, arr_delay, msg_id
FROM feed_lines
WHERE field_count >= 12 AND flight_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_date, carrier, flight_no, origin ORDER BY logged_at DESC, msg_id DESC
) = 1
