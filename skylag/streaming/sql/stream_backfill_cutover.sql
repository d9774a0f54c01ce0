WITH movements AS (
    SELECT unnest([origin, dest]) AS airport, file_name, msg_id
    FROM parsed_lines
    WHERE field_count >= 5 AND (msg_id IS NULL) = (flight_date < DATE '2024-03-01')
)
SELECT airport, count(file_name) AS from_files, count(msg_id) AS from_feed, count(*) AS total
FROM movements
GROUP BY airport
