-- The last good line of each leg id in the leg folders.
WITH legs AS (
    SELECT f[1] AS leg_id, try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS INT) AS flightno,
        f[3] AS origin, f[4] AS dest, f[5] AS carrier, f[6] AS flight_date,
        try_cast(regexp_extract(f[7], '^-?[0-9]+$') AS INT) AS dep_time,
        try_cast(regexp_extract(f[8], '^-?[0-9]+$') AS INT) AS arrival_delay,
        age, file_name, line_no
    FROM csv_lines
    WHERE kind = 'group3_2' AND len(f) = 8
)
SELECT * EXCLUDE (age, file_name, line_no)
FROM legs
WHERE leg_id <> '' AND flightno IS NOT NULL AND dep_time IS NOT NULL AND arrival_delay IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY age, file_name DESC, line_no DESC) = 1
