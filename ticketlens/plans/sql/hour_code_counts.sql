WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour_of_day, violation_code, count(*) AS n
FROM y
GROUP BY 1, 2
