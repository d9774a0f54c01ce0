WITH RECURSIVE tours AS (
    SELECT request_id, first_date, 0 AS legs, x AS airport, 0::BIGINT AS total_delay FROM parsed_requests
    UNION ALL
    SELECT request_id, first_date, legs + 1, dest, min(total_delay + arr_late)
    FROM tours JOIN past_flights ON origin = airport AND flight_date = first_date + 2 * legs
    WHERE legs < 5 AND dest IS NOT NULL AND if(legs = 0, departed < 1200, departed > 1200)
    GROUP BY ALL
)
SELECT request_id, legs, airport, total_delay FROM tours WHERE legs > 0
