WITH messages AS (
    SELECT DISTINCT msg_id, origin, dest, flight_date, dep_time, arr_delay FROM feed_lines WHERE field_count >= 11
)
SELECT request_id, a.msg_id AS first_msg_id, b.msg_id AS second_msg_id, a.arr_delay + b.arr_delay AS total_delay
FROM parsed_requests
JOIN messages a ON a.origin = x AND a.dest = y AND a.flight_date = first_date AND a.dep_time < 1200
JOIN messages b ON b.origin = y AND b.dest = z AND b.flight_date = first_date + 2 AND b.dep_time > 1200
