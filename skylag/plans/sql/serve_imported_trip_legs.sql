WITH legs AS (
    SELECT request_id, 1 AS leg, s.*
    FROM parsed_requests JOIN imported_legs s ON origin = x AND dest = y AND flight_date = first_date::VARCHAR
    UNION ALL
    SELECT request_id, 2, s.*
    FROM parsed_requests JOIN imported_legs s ON origin = y AND dest = z AND flight_date = (first_date + 2)::VARCHAR
    WHERE length(flight_date) = 10
)
SELECT request_id, leg,
    row_number() OVER (PARTITION BY request_id, leg ORDER BY arrival_delay NULLS LAST, leg_id)::INT AS rank,
    flightno, origin, dest, carrier, flight_date::DATE AS flight_date, dep_time, arrival_delay AS delay
FROM legs
WHERE request_id IN (SELECT request_id FROM legs WHERE leg = 1)
