SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY depdelayavg NULLS LAST, carrier)::INT AS rank, c.*
FROM rank_lookups l
JOIN (SELECT *, depdelay / nullif(total, 0) AS depdelayavg FROM origin_carrier_counters) c ON c.origin = l.origin
WHERE question = 'origin_carrier'
QUALIFY rank <= 10
