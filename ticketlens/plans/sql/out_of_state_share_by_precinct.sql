WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT violation_precinct, count(*) AS n,
       CAST(count_if(registration_state IS NOT NULL AND registration_state <> 'NY' AND registration_state <> '99') AS BIGINT) AS n_out_of_state,
       count_if(registration_state IS NOT NULL AND registration_state <> 'NY' AND registration_state <> '99') / count(*)::DOUBLE AS share
FROM y
WHERE violation_precinct IS NOT NULL AND violation_precinct <> 0
GROUP BY violation_precinct
