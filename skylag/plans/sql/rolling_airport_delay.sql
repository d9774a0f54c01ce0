SELECT DISTINCT origin, flight_date,
    count(*) OVER (PARTITION BY origin, flight_date) AS flights,
    avg(dep_late) OVER (PARTITION BY origin, flight_date) AS day_avg,
    avg(dep_late) OVER (by_day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS week_avg,
    avg(dep_late) OVER (by_day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_avg
FROM past_flights
WHERE origin IS NOT NULL AND flight_date IS NOT NULL
WINDOW by_day AS (PARTITION BY origin ORDER BY flight_date - DATE '1970-01-01')
