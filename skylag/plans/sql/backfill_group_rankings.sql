WITH counted AS (
    SELECT 'origin_carrier' AS question, trimmed_origin AS origin, '' AS route_dest, trimmed_carrier AS entry,
        dep_delay AS delay
    FROM file_lines WHERE field_count >= 12
    UNION ALL SELECT 'origin_dest', origin, '', dest, dep_delay FROM file_lines WHERE field_count >= 12
    UNION ALL SELECT 'route_carrier', origin, dest, carrier, arr_delay FROM file_lines WHERE field_count >= 9
)
SELECT question, origin, route_dest, entry, count(*) AS total, sum(delay) / count(*) AS delayavg,
    row_number() OVER (PARTITION BY question, origin, route_dest ORDER BY delayavg, entry)::INT AS rank
FROM counted
WHERE origin <> 'Origin'
GROUP BY question, origin, route_dest, entry
QUALIFY rank <= 10
