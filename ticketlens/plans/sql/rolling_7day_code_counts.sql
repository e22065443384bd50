WITH d AS (SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day FROM tickets WHERE CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END IS NOT NULL),
c AS (SELECT violation_code, issue_day, count(*) AS n_day FROM d WHERE violation_code IS NOT NULL GROUP BY 1, 2)
SELECT violation_code, issue_day, n_day,
       CAST(sum(n_day) OVER (PARTITION BY violation_code ORDER BY issue_day
                             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS n_7day
FROM c
