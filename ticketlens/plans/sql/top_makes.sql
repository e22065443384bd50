WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT vehicle_make, count(*) AS n
FROM y
GROUP BY vehicle_make
ORDER BY n DESC, vehicle_make ASC NULLS LAST
LIMIT 5
