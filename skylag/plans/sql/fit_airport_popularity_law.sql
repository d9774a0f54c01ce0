WITH ranked AS (
    SELECT ln(count(*)) AS y, row_number() OVER (ORDER BY count(*) DESC) AS rank
    FROM (SELECT unnest([origin, dest]) AS airport FROM flight_history)
    WHERE airport IS NOT NULL
    GROUP BY airport
),
points AS (
    SELECT model, y, if(model = 'power', ln(rank), rank) AS x
    FROM (VALUES ('power'), ('exponential')) models(model) LEFT JOIN ranked ON true
)
SELECT model, count(y) AS airport_count,
    CASE WHEN count(DISTINCT y) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT y) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r2
FROM points
GROUP BY model
