SELECT CASE grouping(f.origin, f.dest, f.carrier)
        WHEN 0 THEN 'carrier' WHEN 1 THEN 'route' WHEN 3 THEN 'origin' ELSE 'all' END AS grain,
    coalesce(f.origin, '*') AS origin, coalesce(f.dest, '*') AS dest, coalesce(f.carrier, '*') AS carrier,
    count(*) AS total, avg(dep_late) AS depdelayavg, avg(arr_late) AS arrdelayavg
FROM past_flights f
WHERE f.origin IS NOT NULL AND f.dest IS NOT NULL AND f.carrier IS NOT NULL
GROUP BY ROLLUP (f.origin, f.dest, f.carrier)
HAVING count(*) > 0
