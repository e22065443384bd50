SELECT issue_date, CASE WHEN m IN (3, 4, 5) THEN 'Spring' WHEN m IN (6, 7, 8) THEN 'Summer' WHEN m IN (9, 10, 11) THEN 'Autumn' WHEN m IN (12, 1, 2) THEN 'Winter' END AS season, CASE WHEN m >= 3 AND m <= 5 THEN 'Spring' WHEN m >= 6 AND m <= 8 THEN 'Summer' WHEN m >= 9 AND m <= 12 THEN 'Autumn' ELSE 'Winter' END AS season_compat
FROM (SELECT issue_date, month(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) AS m FROM (SELECT DISTINCT issue_date FROM tickets))
