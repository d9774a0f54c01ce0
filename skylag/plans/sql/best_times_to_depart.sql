SELECT origin, dow_num, dep_time // 100 % 24 AS dep_hour, count(*) AS total, sum(dep_late) / count(*) AS depdelayavg,
    row_number() OVER (PARTITION BY origin ORDER BY depdelayavg, dow_num, dep_hour)::INT AS rank
FROM past_flights
WHERE origin IS NOT NULL AND dow_num BETWEEN 1 AND 7 AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60
GROUP BY origin, dow_num, dep_hour
QUALIFY rank <= 10
