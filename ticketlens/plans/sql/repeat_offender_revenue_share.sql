WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
      AND plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
), fine_lookup AS (
    SELECT violation_code,
           CASE WHEN fine_high_density IS NULL AND fine_other IS NULL THEN NULL
                ELSE (coalesce(fine_high_density, 0) + coalesce(fine_other, 0))::DOUBLE
                     / ((fine_high_density IS NOT NULL)::INTEGER + (fine_other IS NOT NULL)::INTEGER)
           END AS fine
    FROM fines
), p AS (
    SELECT y.plate_id, count(*) AS n, coalesce(sum(f.fine), 0)::DOUBLE AS amount
    FROM y LEFT JOIN fine_lookup f ON y.violation_code = f.violation_code
    GROUP BY 1
), t AS (
    SELECT count(*) AS n_plates,
           CAST(count_if(n >= 10) AS BIGINT) AS n_repeat_plates,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
           CAST(coalesce(sum(CASE WHEN n >= 10 THEN n END), 0) AS BIGINT) AS n_repeat,
           coalesce(sum(amount), 0)::DOUBLE AS amount,
           coalesce(sum(CASE WHEN n >= 10 THEN amount END), 0)::DOUBLE AS amount_repeat
    FROM p
)
SELECT *, CASE WHEN amount > 0 THEN amount_repeat / amount END AS amount_share FROM t
