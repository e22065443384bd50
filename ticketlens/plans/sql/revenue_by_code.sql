WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
top_codes AS (
    SELECT violation_code FROM y WHERE violation_code IS NOT NULL
    GROUP BY violation_code ORDER BY count(*) DESC, violation_code ASC LIMIT 3
),
yt AS (SELECT * FROM y WHERE violation_code IN (SELECT violation_code FROM top_codes)), fine_lookup AS (
    SELECT violation_code,
           CASE WHEN fine_high_density IS NULL AND fine_other IS NULL THEN NULL
                ELSE (coalesce(fine_high_density, 0) + coalesce(fine_other, 0))::DOUBLE
                     / ((fine_high_density IS NOT NULL)::INTEGER + (fine_other IS NOT NULL)::INTEGER)
           END AS fine
    FROM fines
),
c AS (SELECT violation_code, count(*) AS n FROM yt GROUP BY violation_code)
SELECT c.violation_code, c.n, f.fine, c.n * f.fine AS amount
FROM c JOIN fine_lookup f ON c.violation_code = f.violation_code
ORDER BY amount DESC NULLS LAST, c.violation_code
