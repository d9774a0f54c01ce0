SELECT request_id,
    CASE WHEN r.x IS NULL OR r.first_date IS NULL THEN 'invalid'
        WHEN total_delay IS NOT NULL THEN 'ok'
        WHEN EXISTS (
            SELECT 1 FROM past_flights
            WHERE origin = r.x AND dest = r.y AND flight_date = r.first_date AND departed < 1200
        ) THEN 'no_second_leg'
        ELSE 'no_first_leg' END AS status,
    first_record_id, second_record_id, total_delay
FROM parsed_requests r LEFT JOIN past_itineraries USING (x, y, z, first_date)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_delay, first_record_id, second_record_id) = 1
