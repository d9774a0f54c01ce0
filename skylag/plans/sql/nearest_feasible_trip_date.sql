SELECT request_id, i.first_date AS start_date, (i.first_date - r.first_date)::INT AS shift_days, total_delay
FROM parsed_requests r LEFT JOIN past_itineraries i USING (x, y, z)
WHERE r.x IS NOT NULL AND r.first_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(shift_days), shift_days DESC, total_delay) = 1
