WITH flights AS (
    SELECT *, planned + 1 + ((landed - arr_delay - planned - 1) % 1440 + 1440) % 1440 AS due
    FROM planned_lines
    WHERE landed IS NOT NULL AND arr_delay IS NOT NULL AND dep_delay IS NOT NULL
)
SELECT inbound.dest AS stopover, inbound.flight_date, count(*) AS connections,
    count(*) FILTER (onward.planned + onward.dep_delay - inbound.due - inbound.arr_delay < 30) AS missed
FROM flights AS inbound
JOIN flights AS onward ON onward.origin = inbound.dest
WHERE onward.dest <> inbound.origin AND onward.planned - inbound.due BETWEEN 30 AND 180
GROUP BY ALL
