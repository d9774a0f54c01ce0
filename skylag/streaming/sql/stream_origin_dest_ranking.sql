SELECT origin, dest, try_cast(sum(dep_delay) AS BIGINT) AS depdelay, count(*) AS total,
    sum(dep_delay) / total AS depdelayavg,
    row_number() OVER (PARTITION BY origin ORDER BY depdelayavg, dest)::INT AS rank
FROM feed_lines
WHERE field_count >= 12 AND origin <> 'Origin'
GROUP BY origin, dest
QUALIFY rank <= 10
