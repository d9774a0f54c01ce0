-- The history with early and unknown delays, and unknown times, as 0.
SELECT *,
    greatest(coalesce(arr_delay, 0), 0) AS arr_late,
    greatest(coalesce(dep_delay, 0), 0) AS dep_late,
    coalesce(dep_time, 0) AS departed
FROM flight_history
