SELECT airport, count(*) AS total, row_number() OVER (ORDER BY total DESC, airport)::INT AS rank
FROM (SELECT unnest([origin, dest]) AS airport FROM feed_lines WHERE field_count >= 5 AND origin <> 'Origin')
GROUP BY airport
QUALIFY rank <= 10
