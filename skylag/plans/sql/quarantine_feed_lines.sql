SELECT msg_id, job,
    CASE WHEN line IS NULL THEN 'null_line' WHEN origin = 'Origin' THEN 'header' ELSE 'short' END AS reason,
    field_count::INT AS field_count, count(*) AS deliveries, line
FROM feed_lines
JOIN (
    VALUES ('airports', 5), ('carriers', 9), ('route_carrier', 9), ('trips', 11),
        ('origin_carrier', 12), ('origin_dest', 12), ('weekdays', 14)
) jobs(job, need) ON line IS NULL OR origin = 'Origin' OR field_count < need
GROUP BY ALL
