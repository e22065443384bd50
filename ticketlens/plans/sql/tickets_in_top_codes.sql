WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
top_codes AS (
    SELECT violation_code FROM y WHERE violation_code IS NOT NULL
    GROUP BY violation_code ORDER BY count(*) DESC, violation_code ASC LIMIT 3
),
yt AS (SELECT * FROM y WHERE violation_code IN (SELECT violation_code FROM top_codes))
SELECT summons_number, plate_id, registration_state, issue_date, violation_code, vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time, ingested_at
FROM yt
