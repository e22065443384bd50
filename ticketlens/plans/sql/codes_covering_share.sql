WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
c AS (SELECT violation_code, count(*) AS n FROM y WHERE violation_code IS NOT NULL GROUP BY violation_code),
r AS (
    SELECT violation_code, n,
           CAST(row_number() OVER (ORDER BY n DESC, violation_code ASC) AS INTEGER) AS position,
           sum(n) OVER (ORDER BY n DESC, violation_code ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_n,
           sum(n) OVER () AS total
    FROM c
)
SELECT violation_code, position, n, cum_n::DOUBLE / total::DOUBLE AS cum_share
FROM r
WHERE (cum_n - n)::DOUBLE < 0.8 * total::DOUBLE
