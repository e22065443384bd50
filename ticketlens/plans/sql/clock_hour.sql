SELECT violation_time, CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour_of_day
FROM (SELECT DISTINCT violation_time FROM tickets)
