SELECT y AS stopover, first_date AS flight_date, count(*) AS itineraries, count(DISTINCT (x, z)) AS trips,
    count(*) FILTER (total_delay < 15) AS punctual, avg(total_delay) AS delayavg
FROM past_itineraries
GROUP BY ALL
