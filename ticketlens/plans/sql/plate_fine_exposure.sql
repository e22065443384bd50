WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
), fine_lookup AS (
    SELECT violation_code,
           CASE WHEN fine_high_density IS NULL AND fine_other IS NULL THEN NULL
                ELSE (coalesce(fine_high_density, 0) + coalesce(fine_other, 0))::DOUBLE
                     / ((fine_high_density IS NOT NULL)::INTEGER + (fine_other IS NOT NULL)::INTEGER)
           END AS fine
    FROM fines
)
SELECT y.plate_id AS plate_id, count(*) AS n, CAST(count(f.fine) AS BIGINT) AS n_priced,
       coalesce(sum(f.fine), 0)::DOUBLE AS amount
FROM y LEFT JOIN fine_lookup f ON y.violation_code = f.violation_code
WHERE y.plate_id IS NOT NULL AND y.plate_id <> 'BLANKPLATE'
GROUP BY 1
