SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY depdelayavg NULLS LAST, c.dest)::INT AS rank, c.*
FROM rank_lookups l
JOIN (SELECT *, depdelay / nullif(total, 0) AS depdelayavg FROM origin_dest_counters) c ON c.origin = l.origin
WHERE question = 'origin_dest'
QUALIFY rank <= 10
