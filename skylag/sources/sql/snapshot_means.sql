-- The last good line of each key in each snapshot. The mean is always the last field but one.
SELECT kind, age, f[1] AS origin,
    CASE kind WHEN 'group2_2' THEN f[3] WHEN 'group2_3' THEN f[2] END AS dest,
    CASE WHEN kind <> 'group2_2' THEN f[-1] END AS carrier,
    try_cast(f[-2] AS DOUBLE) AS delayavg
FROM csv_lines
WHERE kind <> 'group3_2'
    AND len(f) = CASE kind WHEN 'group2_3' THEN 4 ELSE 3 END
    AND regexp_full_match(f[-2], '-?[0-9]+(\.[0-9]+)?')
QUALIFY row_number() OVER (PARTITION BY dir_path, origin, dest, carrier ORDER BY file_name DESC, line_no DESC) = 1
