WITH used AS (
    SELECT msg_id, origin, dest, dep_delay FROM feed_lines WHERE field_count >= 12 AND origin <> 'Origin'
),
raw AS (SELECT origin, dest, count(*) AS raw_total, sum(dep_delay) / count(*) AS raw_avg FROM used GROUP BY ALL),
clean AS (
    SELECT origin, dest, count(*) AS clean_total, sum(dep_delay) / count(*) AS clean_avg
    FROM (SELECT DISTINCT * FROM used)
    GROUP BY ALL
)
SELECT origin, dest, raw_total, clean_total, raw_avg, clean_avg,
    row_number() OVER (PARTITION BY origin ORDER BY raw_avg, dest)::INT AS raw_rank,
    row_number() OVER (PARTITION BY origin ORDER BY clean_avg, dest)::INT AS clean_rank
FROM raw JOIN clean USING (origin, dest)
