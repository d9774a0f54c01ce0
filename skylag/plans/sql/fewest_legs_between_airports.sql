WITH RECURSIVE links AS (
    SELECT DISTINCT carrier, origin, dest FROM flight_history WHERE carrier IS NOT NULL AND origin <> dest
),
paths(carrier, origin, dest, legs) USING KEY (carrier, origin, dest) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.carrier, p.origin, l.dest, p.legs + 1
    FROM paths p
    JOIN links l ON l.carrier = p.carrier AND l.origin = p.dest AND l.dest <> p.origin
    ANTI JOIN recurring.paths known ON known.carrier = p.carrier AND known.origin = p.origin AND known.dest = l.dest
)
SELECT * FROM paths
