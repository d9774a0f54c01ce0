SELECT flight_no AS flightno, origin, dest, carrier, f[2] AS flight_date, dep_time, arr_delay AS arrival_delay
FROM feed_lines
WHERE field_count >= 11 AND origin <> 'Origin' AND (
    dep_time < 1200 AND EXISTS (SELECT 1 FROM parsed_requests WHERE x = origin AND y = dest)
    OR dep_time > 1200 AND EXISTS (SELECT 1 FROM parsed_requests WHERE y = origin AND z = dest)
)
