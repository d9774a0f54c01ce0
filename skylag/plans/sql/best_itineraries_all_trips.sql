SELECT x, y, z, first_date AS flight_date, first_record_id, second_record_id, total_delay
FROM past_itineraries
QUALIFY row_number() OVER (
    PARTITION BY x, y, z, first_date ORDER BY total_delay, first_record_id, second_record_id
) = 1
