WITH flights AS (SELECT * FROM feed_lines WHERE field_count >= 11)
SELECT request_id,
    CASE WHEN x IS NULL OR first_date IS NULL THEN 'invalid'
        WHEN a.msg_id IS NULL THEN 'no_first_leg'
        WHEN b.msg_id IS NULL THEN 'no_second_leg'
        ELSE 'ok' END AS status,
    a.carrier AS first_carrier, a.flight_no AS first_flightno, a.dep_time AS first_dep_time, a.arr_delay AS first_delay,
    b.carrier AS second_carrier, b.flight_no AS second_flightno, b.dep_time AS second_dep_time,
    b.arr_delay AS second_delay,
    a.arr_delay + b.arr_delay AS total_delay
FROM parsed_requests
LEFT JOIN flights a ON a.origin = x AND a.dest = y AND a.flight_date = first_date AND a.dep_time < 1200
LEFT JOIN flights b ON b.origin = y AND b.dest = z AND b.flight_date = first_date + 2 AND b.dep_time > 1200
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY a.arr_delay, a.dep_time, a.carrier, a.flight_no, b.arr_delay, b.dep_time, b.carrier, b.flight_no
) = 1
