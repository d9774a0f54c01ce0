SELECT c.carrier, valid_from, carrier_name, count(*) AS total, sum(arr_late) / count(*) AS delayavg,
    row_number() OVER (ORDER BY delayavg, c.carrier, valid_from)::INT AS rank
FROM past_flights f ASOF JOIN carriers c ON f.carrier = c.carrier AND f.flight_date >= c.valid_from
GROUP BY c.carrier, valid_from, carrier_name
QUALIFY rank <= 10
