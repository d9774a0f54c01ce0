WITH movements AS (
    SELECT make_timestamp(epoch_us(logged_at))::DATE AS logged, unnest([origin, dest]) AS airport
    FROM feed_lines
    WHERE field_count >= 5 AND origin <> 'Origin'
),
daily AS (SELECT logged, airport, count(*) AS flights FROM movements GROUP BY ALL)
SELECT log_date, row_number() OVER (PARTITION BY log_date ORDER BY sum(flights) DESC, airport)::INT AS rank,
    airport, sum(flights)::BIGINT AS total
FROM (SELECT DISTINCT logged AS log_date FROM daily) JOIN daily ON logged <= log_date
GROUP BY log_date, airport
QUALIFY rank <= 10
