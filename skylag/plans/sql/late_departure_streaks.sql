WITH departures AS (
    SELECT *, row_number() OVER in_order AS place, count(*) FILTER (dep_delay < 15) OVER in_order AS streak
    FROM flight_history
    WHERE origin IS NOT NULL AND carrier IS NOT NULL AND flight_date IS NOT NULL
        AND dep_time IS NOT NULL AND dep_delay IS NOT NULL
    WINDOW in_order AS (PARTITION BY origin, carrier ORDER BY flight_date, dep_time, record_id)
)
SELECT arg_min(record_id, place) AS first_record_id, origin, carrier, min(flight_date) AS first_date,
    max(flight_date) AS last_date, count(*) AS flights, sum(dep_delay)::BIGINT AS depdelay
FROM departures
WHERE dep_delay >= 15
GROUP BY origin, carrier, streak
HAVING count(*) >= 2
