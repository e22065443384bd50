WITH d AS (SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day FROM tickets WHERE CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END IS NOT NULL),
c AS (SELECT violation_code, CAST(year(issue_day) AS INTEGER) AS issue_year, count(*) AS n FROM d
      WHERE violation_code IS NOT NULL GROUP BY 1, 2)
SELECT a.violation_code, a.issue_year, a.n, coalesce(b.n, 0) AS n_prev, a.n - coalesce(b.n, 0) AS change
FROM c a LEFT JOIN c b ON a.violation_code = b.violation_code AND b.issue_year = a.issue_year - 1
