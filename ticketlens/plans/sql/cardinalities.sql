WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT 'registration_state' AS column_name, count(DISTINCT registration_state) AS n_distinct FROM y
UNION ALL SELECT 'violation_code', count(DISTINCT violation_code) FROM y
UNION ALL SELECT 'violation_precinct', count(DISTINCT violation_precinct) FROM y
