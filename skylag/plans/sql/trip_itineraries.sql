SELECT request_id, first_record_id, second_record_id, total_delay,
    row_number() OVER (PARTITION BY request_id ORDER BY total_delay, first_record_id, second_record_id)::INT AS rank
FROM parsed_requests JOIN past_itineraries USING (x, y, z, first_date)
