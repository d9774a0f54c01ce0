WITH used AS (SELECT * FROM file_lines WHERE origin <> 'Origin'),
totals AS (
    SELECT 'airports' AS question, entry, count(*) AS total, NULL::DOUBLE AS delayavg
    FROM (SELECT unnest([origin, dest]) AS entry FROM used WHERE field_count >= 5)
    GROUP BY entry
    UNION ALL
    SELECT 'carriers', carrier, count(*), sum(arr_delay) / count(*) FROM used WHERE field_count >= 9 GROUP BY carrier
    UNION ALL
    SELECT 'weekdays', dow, count(*), sum(arr_delay) / count(*) FROM used WHERE dow <> 'INV' GROUP BY dow
)
SELECT *,
    row_number() OVER (PARTITION BY question ORDER BY if(question = 'airports', -total, delayavg), entry)::INT AS rank
FROM totals
QUALIFY rank <= 10
