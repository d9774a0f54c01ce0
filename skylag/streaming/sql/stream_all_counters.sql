WITH used AS (SELECT * FROM feed_lines WHERE field_count >= 12 AND origin <> 'Origin')
SELECT 'origin_carrier' AS question, origin, '*' AS dest, carrier, sum(dep_delay)::BIGINT AS delay_sum,
    count(*) AS total
FROM used GROUP BY origin, carrier
UNION ALL
SELECT 'origin_dest', origin, dest, '*', sum(dep_delay)::BIGINT, count(*) FROM used GROUP BY origin, dest
UNION ALL
SELECT 'route_carrier', origin, dest, carrier, sum(arr_delay)::BIGINT, count(*) FROM used GROUP BY origin, dest, carrier
