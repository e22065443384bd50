WITH d AS (SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day FROM tickets WHERE CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END IS NOT NULL)
SELECT CAST(year(issue_day) AS INTEGER) AS issue_year, CAST(month(issue_day) AS INTEGER) AS issue_month, violation_code, count(*) AS n
FROM d
GROUP BY 1, 2, 3
