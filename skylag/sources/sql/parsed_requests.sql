SELECT request_id, pieces[1] AS x, pieces[2] AS y, pieces[3] AS z,
    CASE WHEN regexp_full_match(travel_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND travel_date NOT LIKE '%/0000'
        THEN try_strptime(travel_date, '%m/%d/%Y')::DATE END AS first_date
FROM (
    SELECT *, CASE WHEN trip_spec LIKE '%:%:%' THEN string_split(trip_spec, ':') END AS pieces
    FROM trip_requests
)
