WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT p.borough, count(*) AS n
FROM y LEFT JOIN precincts p ON y.violation_precinct = p.precinct
GROUP BY p.borough
