WITH t AS (SELECT DISTINCT * FROM tickets), j AS (
    SELECT summons_number, ingested_at, list_filter([
        CASE WHEN plate_id IS NULL OR plate_id = 'BLANKPLATE' THEN 'plate_id' END,
        CASE WHEN registration_state IS NULL OR registration_state = '99' THEN 'registration_state' END,
        CASE WHEN NOT coalesce(regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND try_strptime(issue_date, '%Y-%m-%d')::DATE <= (ingested_at AT TIME ZONE 'UTC')::DATE, false) THEN 'issue_date' END,
        CASE WHEN violation_code IS NULL OR violation_code NOT BETWEEN 1 AND 99 THEN 'violation_code' END,
        CASE WHEN coalesce(trim(vehicle_body_type, ' '), '') = '' THEN 'vehicle_body_type' END,
        CASE WHEN coalesce(trim(vehicle_make, ' '), '') = '' THEN 'vehicle_make' END,
        CASE WHEN NOT EXISTS (FROM precincts WHERE precinct = violation_precinct) THEN 'violation_precinct' END,
        CASE WHEN NOT EXISTS (FROM precincts WHERE precinct = issuer_precinct) THEN 'issuer_precinct' END,
        CASE WHEN NOT coalesce(regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]'), false) THEN 'violation_time' END
    ], lambda x: x IS NOT NULL) AS bad_columns FROM t
)
FROM j WHERE len(bad_columns) > 0
