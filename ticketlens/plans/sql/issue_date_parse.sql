SELECT issue_date, d AS issue_day, CAST(year(d) AS INTEGER) AS issue_year, CAST(month(d) AS INTEGER) AS issue_month
FROM (SELECT issue_date, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS d FROM (SELECT DISTINCT issue_date FROM tickets))
