WITH t AS (
    SELECT summons_number, issue_date, violation_time, ingested_at,
           CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d') END AS day,
           CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]')
                THEN (CAST(violation_time[1:2] AS INT) % 12 + CASE violation_time[5:5] WHEN 'P' THEN 12 ELSE 0 END) * 60
                     + CAST(violation_time[3:4] AS INT) END AS minutes
    FROM tickets
), e AS (
    SELECT *, day + to_minutes(minutes) AS moment FROM t
)
SELECT summons_number, issue_date, violation_time, ingested_at, moment AS event_at,
       (epoch_us(ingested_at) - epoch_us(moment)) / 3600000000 AS hours_to_feed
FROM e
