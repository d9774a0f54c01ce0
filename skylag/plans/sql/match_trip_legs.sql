WITH trips AS (SELECT DISTINCT x, y, z FROM parsed_requests)
SELECT x, y, z, 1 AS leg, record_id, flight_date, departed AS dep_time, arr_late AS delay
FROM trips JOIN past_flights ON origin = x AND dest = y AND departed < 1200
UNION ALL
SELECT x, y, z, 2, record_id, flight_date, departed, arr_late
FROM trips JOIN past_flights ON origin = y AND dest = z AND departed > 1200
