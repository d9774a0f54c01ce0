SELECT request_id, i.y AS stopover, min(i.total_delay) AS total_delay,
    row_number() OVER (PARTITION BY request_id ORDER BY min(i.total_delay), i.y)::INT AS rank,
    i.y = r.y AS requested
FROM parsed_requests r JOIN past_itineraries i USING (x, z, first_date)
WHERE i.y <> x AND i.y <> z
GROUP BY request_id, r.y, i.y
QUALIFY rank <= 10
