WITH d AS (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day
    FROM tickets
), fine_lookup AS (
    SELECT violation_code,
           CASE WHEN fine_high_density IS NULL AND fine_other IS NULL THEN NULL
                ELSE (coalesce(fine_high_density, 0) + coalesce(fine_other, 0))::DOUBLE
                     / ((fine_high_density IS NOT NULL)::INTEGER + (fine_other IS NOT NULL)::INTEGER)
           END AS fine
    FROM fines
)
SELECT CAST(year(d.issue_day) AS INTEGER) AS issue_year, CAST(month(d.issue_day) AS INTEGER) AS issue_month,
       count(*) AS n, CAST(count(f.fine) AS BIGINT) AS n_priced, coalesce(sum(f.fine), 0)::DOUBLE AS amount
FROM d LEFT JOIN fine_lookup f ON d.violation_code = f.violation_code
WHERE d.issue_day IS NOT NULL
GROUP BY 1, 2
