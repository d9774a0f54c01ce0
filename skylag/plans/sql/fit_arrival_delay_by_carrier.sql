SELECT carrier, count(*) AS flights,
    CASE WHEN count(DISTINCT dep_delay) > 1 THEN regr_slope(arr_delay, dep_delay) END AS slope,
    CASE WHEN count(DISTINCT dep_delay) > 1 THEN regr_intercept(arr_delay, dep_delay) END AS intercept,
    CASE WHEN count(DISTINCT dep_delay) > 1 AND count(DISTINCT arr_delay) > 1
        THEN corr(arr_delay, dep_delay) ** 2 END AS r2
FROM flight_history
WHERE carrier IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY carrier
