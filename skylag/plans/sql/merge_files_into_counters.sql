WITH added AS (
    SELECT origin, dest, sum(dep_delay) AS minutes, count(*) AS lines
    FROM file_lines
    WHERE field_count >= 12 AND origin <> 'Origin'
    GROUP BY ALL
)
SELECT origin, dest, (coalesce(depdelay, 0) + coalesce(minutes, 0))::BIGINT AS depdelay,
    coalesce(total, 0) + coalesce(lines, 0) AS total,
    CASE WHEN earlier.origin IS NULL THEN 'inserted' WHEN lines IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM origin_dest_counters earlier FULL JOIN added USING (origin, dest)
