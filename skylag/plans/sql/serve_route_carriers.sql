SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY arrdelayavg NULLS LAST, carrier)::INT AS rank, c.*
FROM rank_lookups l
JOIN (SELECT *, arrdelay / nullif(total, 0) AS arrdelayavg FROM route_carrier_counters) c
    ON c.origin = l.origin AND c.dest = l.dest
WHERE question = 'route_carrier'
QUALIFY rank <= 10
