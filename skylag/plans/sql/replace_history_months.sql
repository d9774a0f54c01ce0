WITH reissued AS (
    SELECT strftime(flight_date, '%Y-%m') AS flight_month, count(*) AS flights, sum(arr_delay) AS minutes
    FROM file_lines
    WHERE field_count >= 14
        AND starts_with(file_name, 'flights_' || year(flight_date) || '_' || month(flight_date) || '_')
    GROUP BY ALL
),
earlier AS (
    SELECT coalesce(strftime(flight_date, '%Y-%m'), 'unknown') AS flight_month, count(*) AS flights,
        sum(arr_late) AS minutes
    FROM past_flights
    GROUP BY ALL
)
SELECT flight_month, coalesce(reissued.flights, earlier.flights) AS flights,
    coalesce(reissued.minutes, earlier.minutes)::BIGINT AS arrdelay,
    if(reissued.flights IS NULL, 0, coalesce(earlier.flights, 0)) AS replaced
FROM earlier FULL JOIN reissued USING (flight_month)
