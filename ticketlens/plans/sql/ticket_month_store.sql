WITH t AS (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d') END AS day FROM tickets
)
SELECT * EXCLUDE day, CAST(year(day) AS INT) AS issue_year, CAST(month(day) AS INT) AS issue_month FROM t
