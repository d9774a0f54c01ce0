WITH a AS (SELECT origin, sum(coalesce(total, 0))::BIGINT AS by_carrier FROM origin_carrier_counters GROUP BY ALL),
b AS (SELECT origin, sum(coalesce(total, 0))::BIGINT AS by_dest FROM origin_dest_counters GROUP BY ALL),
c AS (SELECT origin, sum(coalesce(total, 0))::BIGINT AS by_route FROM route_carrier_counters GROUP BY ALL)
SELECT origin, by_carrier, by_dest, by_route,
    greatest(coalesce(by_carrier, 0), coalesce(by_dest, 0), coalesce(by_route, 0))
        - least(coalesce(by_carrier, 0), coalesce(by_dest, 0), coalesce(by_route, 0)) AS spread,
    coalesce(by_carrier = by_dest AND by_dest = by_route, false) AS agrees
FROM a FULL JOIN b USING (origin) FULL JOIN c USING (origin)
