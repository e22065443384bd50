WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT 'summons_number' AS column_name, count(*) AS n_rows, CAST(count_if(summons_number IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'plate_id' AS column_name, count(*) AS n_rows, CAST(count_if(plate_id IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'registration_state' AS column_name, count(*) AS n_rows, CAST(count_if(registration_state IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'issue_date' AS column_name, count(*) AS n_rows, CAST(count_if(issue_date IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'violation_code' AS column_name, count(*) AS n_rows, CAST(count_if(violation_code IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'vehicle_body_type' AS column_name, count(*) AS n_rows, CAST(count_if(vehicle_body_type IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'vehicle_make' AS column_name, count(*) AS n_rows, CAST(count_if(vehicle_make IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'violation_precinct' AS column_name, count(*) AS n_rows, CAST(count_if(violation_precinct IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'issuer_precinct' AS column_name, count(*) AS n_rows, CAST(count_if(issuer_precinct IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'violation_time' AS column_name, count(*) AS n_rows, CAST(count_if(violation_time IS NULL) AS BIGINT) AS n_null FROM y
UNION ALL SELECT 'ingested_at' AS column_name, count(*) AS n_rows, CAST(count_if(ingested_at IS NULL) AS BIGINT) AS n_null FROM y
