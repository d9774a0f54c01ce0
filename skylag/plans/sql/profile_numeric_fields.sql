WITH numbers AS (
    SELECT carrier, count(*) OVER (PARTITION BY carrier) AS lines,
        unnest(['flight_no', 'arr_delay', 'dep_time', 'dep_delay', 'dow_num']) AS field_name,
        unnest([f[3], f[9], f[11], f[12], f[14]]) AS written
    FROM feed_lines
    WHERE field_count >= 14 AND origin <> 'Origin'
)
SELECT carrier, field_name,
    CASE WHEN written = '' THEN 'blank'
        WHEN regexp_full_match(written, '[0-9]+') THEN if(try_cast(written AS BIGINT) IS NULL, 'overflow', 'digits')
        WHEN regexp_full_match(written, '-[0-9]+') THEN 'negative'
        WHEN regexp_full_match(written, '-?[0-9]+\.[0-9]+') THEN 'decimal'
        ELSE 'other' END AS form,
    count(*) AS occurrences, count(*) / max(lines) AS fraction
FROM numbers
GROUP BY ALL
