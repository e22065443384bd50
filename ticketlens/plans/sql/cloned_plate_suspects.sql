WITH t AS (
    SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY ingested_at DESC) = 1
), e AS (
    SELECT summons_number, plate_id, registration_state, borough,
           try_strptime(issue_date, '%Y-%m-%d') + to_minutes(CAST(
               (CAST(violation_time[1:2] AS INT) % 12 + CASE WHEN violation_time[5] = 'P' THEN 12 ELSE 0 END) * 60 + CAST(violation_time[3:4] AS INT) AS INT)) AS moment
    FROM t JOIN precincts ON precinct = violation_precinct
    WHERE regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]')
      AND plate_id <> 'BLANKPLATE' AND registration_state <> '99'
), s AS (
    SELECT DISTINCT a.* FROM e a JOIN e b ON a.plate_id = b.plate_id AND a.registration_state = b.registration_state AND a.borough <> b.borough
        AND b.moment BETWEEN a.moment - INTERVAL 30 MINUTE AND a.moment + INTERVAL 30 MINUTE
)
SELECT plate_id, registration_state, count(*) AS n_suspect, min(moment) AS first_at, max(moment) AS last_at FROM s GROUP BY 1, 2
