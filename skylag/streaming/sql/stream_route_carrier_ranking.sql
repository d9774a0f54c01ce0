SELECT origin, dest, carrier, sum(arr_delay)::BIGINT AS arrdelay, count(*) AS total, arrdelay / total AS arrdelayavg,
    row_number() OVER (PARTITION BY origin, dest ORDER BY arrdelayavg, carrier)::INT AS rank
FROM feed_lines
WHERE field_count >= 9 AND origin <> 'Origin'
GROUP BY origin, dest, carrier
QUALIFY rank <= 10
