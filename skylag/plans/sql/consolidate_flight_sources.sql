WITH reports AS (
    SELECT DISTINCT flight_date, carrier, origin, dest,
        try_cast(regexp_extract(f[3], '^-?[0-9]+$') AS BIGINT) AS flight_no,
        try_cast(regexp_extract(f[9], '^-?[0-9]+$') AS BIGINT) AS arr_delay,
        try_cast(regexp_extract(f[12], '^-?[0-9]+$') AS BIGINT) AS dep_delay,
        if(msg_id IS NULL, 'files', 'feed') AS source, logged_at, msg_id, file_name, line_no
    FROM parsed_lines
    WHERE field_count >= 12
    UNION ALL BY NAME
    SELECT *, 'history' AS source FROM flight_history
), tidy AS (
    SELECT * EXCLUDE (carrier, origin, dest),
        nullif(translate(regexp_replace(COLUMNS(['carrier', 'origin', 'dest']), '^[ \t\xA0"]+|[ \t\xA0"]+$', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
    FROM reports
)
SELECT flight_date, carrier, flight_no, origin, dest, arr_delay, dep_delay, source,
    count(*) OVER flight AS reports, count(DISTINCT arr_delay) OVER flight > 1 AS disputed
FROM tidy
WHERE flight_date IS NOT NULL AND carrier IS NOT NULL AND flight_no IS NOT NULL AND origin IS NOT NULL
WINDOW flight AS (PARTITION BY flight_date, carrier, flight_no, origin)
QUALIFY row_number() OVER (
    flight ORDER BY source, logged_at DESC, msg_id DESC, file_name DESC, line_no DESC, record_id DESC
) = 1
