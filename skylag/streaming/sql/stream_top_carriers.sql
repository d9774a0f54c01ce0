SELECT carrier, sum(arr_delay) / count(*) AS delayavg, row_number() OVER (ORDER BY delayavg, carrier)::INT AS rank
FROM feed_lines
WHERE field_count >= 9 AND origin <> 'Origin'
GROUP BY carrier
QUALIFY rank <= 10
