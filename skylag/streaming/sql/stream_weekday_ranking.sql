SELECT dow, sum(arr_delay) / count(*) AS delayavg, row_number() OVER (ORDER BY delayavg, dow)::INT AS rank
FROM feed_lines
WHERE dow <> 'INV' AND origin <> 'Origin'
GROUP BY dow
