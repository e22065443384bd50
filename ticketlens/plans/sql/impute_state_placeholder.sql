WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
fill AS (
    SELECT registration_state AS v FROM y
    WHERE registration_state IS NOT NULL AND registration_state <> '99'
    GROUP BY registration_state ORDER BY count(*) DESC, registration_state ASC LIMIT 1
)
SELECT summons_number, plate_id, CASE WHEN registration_state = '99' THEN coalesce((SELECT v FROM fill), registration_state) ELSE registration_state END AS registration_state, issue_date, violation_code,
       vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time, ingested_at
FROM y
