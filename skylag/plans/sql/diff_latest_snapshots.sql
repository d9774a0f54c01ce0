WITH latest AS (
    SELECT origin, dest, max(delayavg) FILTER (age = 2) AS old_avg, max(delayavg) FILTER (age = 1) AS new_avg
    FROM snapshot_means
    WHERE kind = 'group2_2'
    GROUP BY ALL
)
SELECT origin, dest,
    CASE WHEN old_avg IS NULL THEN 'added' WHEN new_avg IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
    old_avg, new_avg
FROM latest
WHERE old_avg IS DISTINCT FROM new_avg
