WITH t AS (
    SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY ingested_at DESC) = 1
), e AS (
    SELECT summons_number, plate_id, registration_state, violation_precinct,
           try_strptime(issue_date, '%Y-%m-%d') + to_minutes(CAST(
               (CAST(violation_time[1:2] AS INT) % 12 + CASE WHEN violation_time[5] = 'P' THEN 12 ELSE 0 END) * 60 + CAST(violation_time[3:4] AS INT) AS INT)) AS moment
    FROM t
    WHERE regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]')
      AND plate_id <> 'BLANKPLATE' AND registration_state <> '99' AND violation_precinct <> 0
), o AS (
    SELECT *, lag(moment) OVER (PARTITION BY plate_id, registration_state, violation_precinct ORDER BY moment, summons_number) AS before FROM e WHERE moment IS NOT NULL
), s AS (
    SELECT o.*, CASE WHEN before >= moment - INTERVAL 48 HOUR AND NOT EXISTS (
        FROM e x WHERE x.plate_id = o.plate_id AND x.registration_state = o.registration_state
            AND x.violation_precinct <> o.violation_precinct AND x.moment > o.before AND x.moment < o.moment) THEN 0 ELSE 1 END AS starts FROM o
), g AS (
    SELECT *, sum(starts) OVER (PARTITION BY plate_id, registration_state, violation_precinct ORDER BY moment, summons_number) AS episode FROM s
)
SELECT plate_id, registration_state, violation_precinct, min(moment) AS first_at, max(moment) AS last_at, count(*) AS n
FROM g GROUP BY plate_id, registration_state, violation_precinct, episode HAVING count(*) > 1
