WITH RECURSIVE links AS (
    SELECT origin, dest, sum(arr_late) / count(*) AS direct_delay FROM past_flights WHERE origin <> dest GROUP BY ALL
),
paths(origin, dest, path_delay) USING KEY (origin, dest) AS (
    SELECT * FROM links
    UNION ALL
    SELECT p.origin, l.dest, min(p.path_delay + l.direct_delay)
    FROM paths p
    JOIN links l ON l.origin = p.dest AND l.dest <> p.origin
    LEFT JOIN recurring.paths known ON known.origin = p.origin AND known.dest = l.dest
    WHERE known.path_delay IS NULL OR p.path_delay + l.direct_delay < known.path_delay
    GROUP BY ALL
)
SELECT * FROM paths LEFT JOIN links USING (origin, dest)
