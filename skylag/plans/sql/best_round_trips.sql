SELECT x AS home, first_date AS flight_date, y AS stopover, first_record_id, second_record_id, total_delay,
    count(DISTINCT y) OVER (PARTITION BY x, first_date) AS choices
FROM past_itineraries
WHERE x = z AND x <> y
QUALIFY row_number() OVER (PARTITION BY x, first_date ORDER BY total_delay, y, first_record_id, second_record_id) = 1
