WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
f AS (SELECT * FROM y WHERE violation_precinct IS NOT NULL AND violation_precinct <> 0 AND violation_code IS NOT NULL),
c AS (SELECT violation_precinct, violation_code, count(*) AS n FROM f GROUP BY 1, 2)
SELECT violation_precinct, violation_code, n,
       n / sum(n) OVER (PARTITION BY violation_precinct)::DOUBLE AS precinct_share,
       (n / sum(n) OVER (PARTITION BY violation_precinct)::DOUBLE)
         / (sum(n) OVER (PARTITION BY violation_code) / sum(n) OVER ()::DOUBLE) AS lift
FROM c
