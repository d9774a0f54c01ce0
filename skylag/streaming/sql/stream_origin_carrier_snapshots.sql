SELECT trimmed_origin AS origin, trimmed_carrier AS carrier, sum(dep_delay) / count(*) AS delayavg
FROM feed_lines
WHERE field_count >= 12 AND trimmed_origin <> 'Origin'
GROUP BY trimmed_origin, trimmed_carrier
