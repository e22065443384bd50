SELECT violation_time, CASE WHEN h < 4 THEN '1_hour' WHEN h < 8 THEN '2_hour' WHEN h < 12 THEN '3_hour' WHEN h < 16 THEN '4_hour' WHEN h < 20 THEN '5_hour' WHEN h < 24 THEN '6_hour' END AS time_bin
FROM (SELECT violation_time, CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS h FROM (SELECT DISTINCT violation_time FROM tickets))
