SELECT file_name, line_no, flight_date, flight_no, origin, dest, carrier, arr_delay, dep_time, dep_delay, dow_num, dow
FROM file_lines
WHERE field_count >= 14 AND origin <> 'Origin'
