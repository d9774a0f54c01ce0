SELECT dow AS coded_dow, coalesce(upper(strftime(flight_date, '%a')), 'INV') AS calendar_dow, count(*) AS flights,
    count(*) / sum(count(*)) OVER (PARTITION BY dow) AS fraction
FROM file_lines
WHERE field_count >= 14 AND origin <> 'Origin'
GROUP BY 1, 2
