SELECT * EXCLUDE (leg_id), count(*) AS copies, min(leg_id) AS leg_id_to_keep
FROM stored_legs
GROUP BY ALL
HAVING count(*) > 1
