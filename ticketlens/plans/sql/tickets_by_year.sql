SELECT CAST(year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) AS INTEGER) AS year, count(*) AS n
FROM tickets
GROUP BY 1
