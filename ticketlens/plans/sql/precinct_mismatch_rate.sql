WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT issuer_precinct, count(*) AS n,
       CAST(count_if(violation_precinct IS DISTINCT FROM issuer_precinct) AS BIGINT) AS n_elsewhere,
       count_if(violation_precinct IS DISTINCT FROM issuer_precinct) / count(*)::DOUBLE AS share
FROM y
WHERE issuer_precinct IS NOT NULL AND issuer_precinct <> 0
GROUP BY issuer_precinct
