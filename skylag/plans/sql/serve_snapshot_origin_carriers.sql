WITH answers AS (
    SELECT lookup_id, origin, carrier, delayavg
    FROM rank_lookups JOIN snapshot_means USING (origin)
    WHERE question = 'origin_carrier' AND kind = 'group2_1' AND age = 1
),
sides AS (
    SELECT *, 'best' AS side, row_number() OVER (PARTITION BY lookup_id ORDER BY delayavg, carrier) AS rank FROM answers
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY lookup_id ORDER BY delayavg DESC, carrier) FROM answers
)
SELECT lookup_id, side, rank::INT AS rank, origin, carrier, delayavg FROM sides WHERE rank <= 10
