SELECT DISTINCT summons_number, plate_id, registration_state, issue_date, violation_code, vehicle_body_type, vehicle_make, violation_precinct, issuer_precinct, violation_time, ingested_at
FROM tickets
