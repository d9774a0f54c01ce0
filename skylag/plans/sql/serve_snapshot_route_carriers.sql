SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY delayavg, carrier)::INT AS rank,
    origin, dest, carrier, delayavg
FROM rank_lookups JOIN snapshot_means USING (origin, dest)
WHERE question = 'route_carrier' AND kind = 'group2_3' AND age = 1
QUALIFY rank <= 10
