SELECT origin, dest, sum(arr_delay) / count(*) AS delayavg, carrier
FROM file_lines
WHERE field_count >= 9 AND origin <> 'Origin'
GROUP BY ALL
