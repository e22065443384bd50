WITH y AS (
    SELECT issuer_precinct, violation_code FROM tickets
    WHERE regexp_full_match(issue_date, '2017-[0-9]{2}-[0-9]{2}') AND try_strptime(issue_date, '%Y-%m-%d') IS NOT NULL
), busiest AS (
    SELECT issuer_precinct FROM y WHERE issuer_precinct <> 0
    GROUP BY 1 ORDER BY count(*) DESC, issuer_precinct LIMIT 3
), counts AS (
    SELECT issuer_precinct, violation_code, count(*) AS c,
           dense_rank() OVER (PARTITION BY issuer_precinct ORDER BY count(*) DESC) AS rnk
    FROM y JOIN busiest USING (issuer_precinct)
    WHERE violation_code IS NOT NULL GROUP BY 1, 2
)
SELECT violation_code, CAST(count_if(rnk <= 3) AS INT) AS n_precincts, CAST(sum(c) AS BIGINT) AS n
FROM counts GROUP BY 1 HAVING count_if(rnk <= 3) > 0
