-- Every line of the feed and of the files, split at each comma. DuckDB counts fields from 1.
SELECT *,
    len(f) AS field_count,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND f[2] >= '0001'
        THEN try_cast(f[2] AS DATE) END AS flight_date,
    f[4] AS origin,
    f[5] AS dest,
    f[7] AS carrier,
    regexp_replace(f[4], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_origin,
    regexp_replace(f[7], '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS trimmed_carrier,
    coalesce(try_cast(regexp_extract(f[3], '^[0-9]+$') AS BIGINT), 0) AS flight_no,
    coalesce(try_cast(regexp_extract(f[9], '^[0-9]+$') AS BIGINT), 0) AS arr_delay,
    coalesce(try_cast(regexp_extract(f[11], '^[0-9]+$') AS BIGINT), 0) AS dep_time,
    coalesce(try_cast(regexp_extract(f[12], '^[0-9]+$') AS BIGINT), 0) AS dep_delay,
    coalesce(try_cast(regexp_extract(f[14], '^[0-9]+$') AS BIGINT), 0) AS dow_num,
    CASE WHEN dow_num BETWEEN 1 AND 7
        THEN ['SUN', 'MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT'][dow_num] ELSE 'INV' END AS dow
FROM (
    SELECT *, string_split(line, ',') AS f FROM flight_feed
    UNION ALL BY NAME
    SELECT *, string_split(line, ',') AS f FROM flight_files
)
