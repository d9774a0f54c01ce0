WITH legs AS (
    SELECT request_id, 1 AS leg, l.*
    FROM parsed_requests JOIN feed_lines l ON origin = x AND dest = y AND flight_date = first_date
    WHERE field_count >= 11 AND dep_time < 1200
    UNION ALL
    SELECT request_id, 2, l.*
    FROM parsed_requests JOIN feed_lines l ON origin = y AND dest = z AND flight_date = first_date + 2
    WHERE field_count >= 11 AND dep_time > 1200
)
SELECT request_id, leg,
    row_number() OVER (PARTITION BY request_id, leg ORDER BY arr_delay, dep_time, carrier, flight_no)::INT AS rank,
    flight_no AS flightno, origin, dest, carrier, flight_date, dep_time, arr_delay AS delay
FROM legs
WHERE request_id IN (SELECT request_id FROM legs WHERE leg = 1)
