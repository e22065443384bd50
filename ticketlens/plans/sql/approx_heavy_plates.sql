WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT plate_id, count(*) AS n
FROM y
WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
GROUP BY plate_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM y)
