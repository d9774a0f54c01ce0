SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY delayavg, m.dest)::INT AS rank,
    origin, m.dest, delayavg
FROM rank_lookups JOIN snapshot_means m USING (origin)
WHERE question = 'origin_dest' AND kind = 'group2_2' AND age = 1
QUALIFY rank <= 10
