WITH ends AS (SELECT unnest([origin, dest]) AS airport, unnest([true, false]) AS leaves FROM flight_history)
SELECT airport, airport_name, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
    count(*) AS total, row_number() OVER (ORDER BY total DESC, airport)::INT AS rank
FROM ends LEFT JOIN airports USING (airport)
WHERE airport IS NOT NULL
GROUP BY airport, airport_name
QUALIFY rank <= 10
