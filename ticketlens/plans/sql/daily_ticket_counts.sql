WITH d AS (SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day FROM tickets WHERE CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END IS NOT NULL)
SELECT issue_day, count(*) AS n, count(DISTINCT plate_id) AS n_plates
FROM d
GROUP BY issue_day
