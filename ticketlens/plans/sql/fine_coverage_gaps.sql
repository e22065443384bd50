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
),
c AS (SELECT violation_code, count(*) AS n FROM y WHERE violation_code IS NOT NULL GROUP BY violation_code)
SELECT c.violation_code, c.n,
       CASE WHEN f.violation_code IS NULL THEN 'no_row' ELSE 'no_fine' END AS reason
FROM c LEFT JOIN fine_lookup f ON c.violation_code = f.violation_code
WHERE f.violation_code IS NULL OR f.fine IS NULL
