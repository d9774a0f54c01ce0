WITH listed AS (
    SELECT unnest(['origin', 'dest']) AS field_name, airport AS code FROM airports
    UNION SELECT 'carrier', carrier FROM carriers
),
uses AS (
    SELECT flight_date, unnest(['origin', 'dest', 'carrier']) AS field_name, unnest([origin, dest, carrier]) AS code
    FROM flight_history
)
SELECT uses.field_name, uses.code, count(*) AS flights, min(flight_date) AS first_date, max(flight_date) AS last_date,
    meant.code AS suggestion
FROM uses
ANTI JOIN listed USING (field_name, code)
LEFT JOIN listed meant ON meant.field_name = uses.field_name
    AND meant.code = translate(trim(uses.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE uses.code IS NOT NULL
GROUP BY ALL
