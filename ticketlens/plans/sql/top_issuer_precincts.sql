WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT issuer_precinct, count(*) AS n
FROM y
WHERE issuer_precinct IS NULL OR issuer_precinct <> 0
GROUP BY issuer_precinct
ORDER BY n DESC, issuer_precinct ASC NULLS LAST
LIMIT 5
