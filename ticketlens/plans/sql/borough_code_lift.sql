WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
      AND violation_code IS NOT NULL
), c AS (
    SELECT p.borough, y.violation_code, count(*) AS n
    FROM y JOIN precincts p ON y.violation_precinct = p.precinct
    GROUP BY 1, 2
), s AS (
    SELECT borough, violation_code, n,
           n / sum(n) OVER (PARTITION BY borough) AS borough_share,
           sum(n) OVER (PARTITION BY violation_code) AS code_n,
           sum(n) OVER () AS total
    FROM c
)
SELECT borough, violation_code, n, borough_share, borough_share / (code_n / total) AS lift
FROM s
