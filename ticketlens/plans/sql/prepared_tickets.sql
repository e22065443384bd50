WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
u AS (SELECT DISTINCT summons_number, plate_id, registration_state, issue_date, violation_code, vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time, ingested_at FROM y),
fill AS (
    SELECT registration_state AS v FROM u
    WHERE registration_state IS NOT NULL AND registration_state <> '99'
    GROUP BY registration_state ORDER BY count(*) DESC, registration_state ASC LIMIT 1
),
p AS (
    SELECT * REPLACE (CASE WHEN registration_state = '99' THEN coalesce((SELECT v FROM fill), registration_state)
                           ELSE registration_state END AS registration_state),
           CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day, CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour_of_day
    FROM u
)
SELECT summons_number, plate_id, registration_state, issue_date, violation_code, vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time, ingested_at, issue_day, CAST(month(issue_day) AS INTEGER) AS issue_month, CASE WHEN month(issue_day) IN (3, 4, 5) THEN 'Spring' WHEN month(issue_day) IN (6, 7, 8) THEN 'Summer' WHEN month(issue_day) IN (9, 10, 11) THEN 'Autumn' WHEN month(issue_day) IN (12, 1, 2) THEN 'Winter' END AS season,
       hour_of_day, CASE WHEN hour_of_day < 4 THEN '1_hour' WHEN hour_of_day < 8 THEN '2_hour' WHEN hour_of_day < 12 THEN '3_hour' WHEN hour_of_day < 16 THEN '4_hour' WHEN hour_of_day < 20 THEN '5_hour' WHEN hour_of_day < 24 THEN '6_hour' END AS time_bin
FROM p
