SELECT origin, dest, flight_date, if(dep_time < 1200, 'AM', 'PM') AS half, carrier, flight_no AS flightno, dep_time,
    arr_delay AS delay
FROM feed_lines
WHERE field_count >= 11 AND flight_date IS NOT NULL AND dep_time <> 1200
QUALIFY row_number() OVER (
    PARTITION BY origin, dest, flight_date, half ORDER BY arr_delay, dep_time, carrier, flight_no
) = 1
