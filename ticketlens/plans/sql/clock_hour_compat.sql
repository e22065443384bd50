SELECT violation_time, h AS hour_of_day, CASE WHEN h >= 0 AND h < 4 THEN '1_hour' WHEN h >= 4 AND h < 8 THEN '2_hour' WHEN h >= 8 AND h < 12 THEN '3_hour' WHEN h >= 12 AND h < 16 THEN '4_hour' WHEN h >= 16 AND h < 20 THEN '5hour' ELSE '6_hour' END AS time_bin
FROM (SELECT violation_time, CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS h FROM (SELECT DISTINCT violation_time FROM tickets))
