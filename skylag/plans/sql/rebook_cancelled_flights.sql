SELECT lost.file_name, lost.line_no, lost.flight_date, lost.origin, lost.dest,
    flown.file_name AS next_file_name, flown.line_no AS next_line_no, flown.leaves - lost.planned AS wait_minutes
FROM planned_lines AS lost
LEFT JOIN (SELECT *, planned + coalesce(dep_delay, 0) AS leaves FROM planned_lines WHERE NOT cancelled) AS flown
    ON flown.origin = lost.origin AND flown.dest = lost.dest AND flown.leaves >= lost.planned
WHERE lost.cancelled
QUALIFY row_number() OVER (
    PARTITION BY lost.file_name, lost.line_no ORDER BY leaves, flown.file_name, flown.line_no
) = 1
