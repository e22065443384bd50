WITH current_version AS (
    SELECT * FROM tickets
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY ingested_at DESC) = 1
), d AS (
    SELECT DISTINCT plate_id,
           CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS day,
           registration_state
    FROM current_version
    WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
      AND registration_state IS NOT NULL AND registration_state <> '99'
), h AS (
    SELECT *, lag(registration_state) OVER (PARTITION BY plate_id ORDER BY day, registration_state) AS prev
    FROM d
    WHERE day IS NOT NULL
), p AS (
    SELECT plate_id, count(DISTINCT day) AS n_days, count(DISTINCT registration_state) AS n_states,
           CAST(count_if(prev IS NOT NULL AND prev <> registration_state) AS BIGINT) AS n_changes,
           min(day) AS first_day, max(day) AS last_day, count(*) AS pairs
    FROM h
    GROUP BY plate_id
)
SELECT * EXCLUDE (pairs), CASE WHEN n_changes = 1 AND n_states = 2 AND pairs = n_days THEN 'switch' ELSE 'mixed' END AS kind
FROM p
WHERE n_changes >= 1
