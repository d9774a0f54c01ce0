-- Every morning flight with every afternoon flight that leaves its destination two days later.
SELECT a.origin AS x, a.dest AS y, b.dest AS z, a.flight_date AS first_date,
    a.record_id AS first_record_id, b.record_id AS second_record_id, a.arr_late + b.arr_late AS total_delay
FROM past_flights a
JOIN past_flights b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
WHERE a.departed < 1200 AND b.departed > 1200 AND a.origin IS NOT NULL AND b.dest IS NOT NULL
