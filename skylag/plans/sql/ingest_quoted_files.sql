WITH unwrapped AS (
    SELECT file_name, line_no, [
        if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece)
        FOR piece IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS f
    FROM flight_files
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
)
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001'
        THEN try_cast(f[2] AS DATE) END AS flight_date,
    nullif(f[4], '') AS origin, nullif(f[5], '') AS dest, nullif(f[7], '') AS carrier,
    try_cast(regexp_extract(f[9], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS arr_delay,
    try_cast(regexp_extract(f[12], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS dep_delay
FROM unwrapped
WHERE len(f) >= 14 AND f[4] <> 'Origin'
