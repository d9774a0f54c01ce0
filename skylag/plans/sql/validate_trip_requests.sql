SELECT request_id, x, y, z, first_date, first_date + 2 AS second_date,
    CASE WHEN x IS NULL THEN 'bad_spec'
        WHEN first_date IS NULL THEN 'bad_date'
        WHEN list_has_all((SELECT list(airport) FROM airports), [x, y, z]) THEN 'ok'
        ELSE 'unknown_airport' END AS status
FROM parsed_requests
