WITH sorted AS (
    SELECT origin, dest, count(*) AS flights, list(arr_delay ORDER BY arr_delay) AS delays
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY ALL
)
SELECT origin, dest, flights, delays[(50 * flights + 99) // 100] AS p50, delays[(90 * flights + 99) // 100] AS p90,
    delays[(99 * flights + 99) // 100] AS p99, delays[flights] AS worst
FROM sorted
