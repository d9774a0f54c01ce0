WITH beside_peers AS (
    SELECT *, avg(arr_late) OVER (
        PARTITION BY origin, dest ORDER BY carrier
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS peer_delay
    FROM past_flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL
)
SELECT carrier, count(DISTINCT (origin, dest)) AS routes, count(*) AS flights, avg(arr_late) AS own_avg,
    avg(peer_delay) AS peer_avg, own_avg / nullif(peer_avg, 0) AS ratio
FROM beside_peers
WHERE peer_delay IS NOT NULL
GROUP BY carrier
