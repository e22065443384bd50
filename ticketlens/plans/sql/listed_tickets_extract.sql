SELECT * FROM tickets
WHERE regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(issue_date, '%Y-%m-%d')) = 2017
  AND violation_code IN (21, 36, 38) AND issuer_precinct IN (19, 14, 1)
