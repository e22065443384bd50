WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
), c AS (
    SELECT CAST(isodow(try_strptime(issue_date, '%Y-%m-%d')::DATE) AS INTEGER) AS weekday, violation_code, count(*) AS n
    FROM y
    GROUP BY 1, 2
)
SELECT weekday, violation_code, n, n / sum(n) OVER (PARTITION BY violation_code) AS share_of_code
FROM c
