WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
busiest AS (
    SELECT issuer_precinct FROM y WHERE issuer_precinct IS NOT NULL AND issuer_precinct <> 0
    GROUP BY issuer_precinct ORDER BY count(*) DESC, issuer_precinct ASC LIMIT 3
),
c AS (
    SELECT issuer_precinct, violation_code, count(*) AS n FROM y
    WHERE issuer_precinct IN (SELECT issuer_precinct FROM busiest)
    GROUP BY issuer_precinct, violation_code
)
SELECT issuer_precinct, violation_code, n,
       CAST(dense_rank() OVER (PARTITION BY issuer_precinct ORDER BY n DESC) AS INTEGER) AS rnk
FROM c
