SELECT plate_id, count(*) AS n, count(DISTINCT violation_code) AS n_codes,
       min(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) AS first_day, max(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) AS last_day
FROM tickets
WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
GROUP BY plate_id
