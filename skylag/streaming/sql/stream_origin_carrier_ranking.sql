SELECT trimmed_origin AS origin, trimmed_carrier AS carrier, sum(dep_delay)::BIGINT AS depdelay, count(*) AS total,
    depdelay / total AS depdelayavg,
    row_number() OVER (PARTITION BY trimmed_origin ORDER BY depdelayavg, trimmed_carrier)::INT AS rank
FROM feed_lines
WHERE field_count >= 12 AND trimmed_origin <> 'Origin'
GROUP BY trimmed_origin, trimmed_carrier
QUALIFY rank <= 10
