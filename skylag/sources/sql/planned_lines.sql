-- The file lines with a planned departure. Moments are minutes since 1970.
SELECT file_name, line_no, flight_date, origin, dest, f[11] = '' AS cancelled,
    (flight_date - DATE '1970-01-01') * 1440
        + try_cast(f[10][:2] AS INT) % 24 * 60 + try_cast(f[10][3:] AS INT) AS planned,
    CASE WHEN regexp_full_match(f[8], '([01][0-9]|2[0-3])[0-5][0-9]|2400')
        THEN try_cast(f[8][:2] AS INT) * 60 + try_cast(f[8][3:] AS INT) END AS landed,
    try_cast(regexp_extract(f[9], '^-?[0-9]{1,9}$') AS BIGINT) AS arr_delay,
    try_cast(regexp_extract(f[12], '^-?[0-9]{1,9}$') AS BIGINT) AS dep_delay
FROM file_lines
WHERE field_count >= 12 AND flight_date IS NOT NULL AND regexp_full_match(f[10], '([01][0-9]|2[0-3])[0-5][0-9]|2400')
