WITH days AS (
    SELECT *, ((dep_time // 100 * 60 + dep_time % 100 - dep_delay % 1440) % 1440 + 1440) % 1440 AS minute
    FROM flight_history
    WHERE COLUMNS(['carrier', 'flight_no', 'origin', 'dest', 'flight_date', 'dep_delay']) IS NOT NULL
        AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
    QUALIFY row_number() OVER (PARTITION BY carrier, flight_no, origin, dest, flight_date ORDER BY record_id DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY carrier, flight_no, origin, dest ORDER BY flight_date)
        - row_number() OVER (PARTITION BY carrier, flight_no, origin, dest, minute ORDER BY flight_date) AS run
    FROM days
)
SELECT carrier, flight_no, origin, dest, min(flight_date) AS valid_from, max(flight_date) AS valid_to,
    (minute // 60 * 100 + minute % 60)::INT AS planned_time, count(*) AS days_flown,
    array_to_string(list_sort(list(DISTINCT isodow(flight_date))), '') AS weekdays
FROM runs
GROUP BY carrier, flight_no, origin, dest, minute, run
