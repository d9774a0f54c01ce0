WITH used AS (
    SELECT carrier, date_trunc('month', flight_date)::DATE AS flown, arr_late
    FROM past_flights
    WHERE carrier IS NOT NULL AND flight_date IS NOT NULL
),
standings AS (
    SELECT month_start, carrier, count(*) FILTER (flown = month_start) AS month_flights, count(*) AS total,
        sum(arr_late) / count(*) AS delayavg,
        row_number() OVER (PARTITION BY month_start ORDER BY delayavg, carrier)::INT AS rank
    FROM (SELECT DISTINCT flown AS month_start FROM used) JOIN used ON flown <= month_start
    GROUP BY month_start, carrier
)
SELECT *, lag(rank) OVER (PARTITION BY carrier ORDER BY month_start) AS previous_rank FROM standings
