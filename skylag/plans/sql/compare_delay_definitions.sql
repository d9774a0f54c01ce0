SELECT carrier, count(*) AS flights, count(arr_delay) AS reported,
    sum(arr_late) / count(*) AS zeroed_avg,
    sum(arr_late) / nullif(count(arr_delay), 0) AS reported_avg,
    sum(arr_delay) / nullif(count(arr_delay), 0) AS signed_avg,
    row_number() OVER (ORDER BY zeroed_avg, carrier)::INT AS zeroed_rank,
    row_number() OVER (ORDER BY reported_avg NULLS LAST, carrier)::INT AS reported_rank,
    row_number() OVER (ORDER BY signed_avg NULLS LAST, carrier)::INT AS signed_rank
FROM past_flights
WHERE carrier IS NOT NULL
GROUP BY carrier
