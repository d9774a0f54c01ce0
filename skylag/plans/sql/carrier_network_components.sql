WITH RECURSIVE links AS (
    SELECT DISTINCT carrier, date_trunc('month', flight_date)::DATE AS month_start,
        unnest([origin, dest]) AS airport, unnest([dest, origin]) AS neighbour
    FROM flight_history
    WHERE carrier IS NOT NULL AND flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
),
labels(carrier, month_start, airport, component) USING KEY (carrier, month_start, airport) AS (
    SELECT DISTINCT carrier, month_start, airport, airport FROM links
    UNION ALL
    SELECT l.carrier, l.month_start, l.neighbour, min(spread.component)
    FROM labels spread
    JOIN links l USING (carrier, month_start, airport)
    JOIN recurring.labels known
        ON known.carrier = l.carrier AND known.month_start = l.month_start AND known.airport = l.neighbour
    WHERE spread.component < known.component
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY carrier, month_start, component) AS component_size FROM labels
