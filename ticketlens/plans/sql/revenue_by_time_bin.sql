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
), h AS (
    SELECT y.violation_code, CASE WHEN regexp_full_match(y.violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(substr(y.violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(y.violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END END AS hour_of_day
    FROM y
)
SELECT CASE WHEN hour_of_day < 4 THEN '1_hour' WHEN hour_of_day < 8 THEN '2_hour' WHEN hour_of_day < 12 THEN '3_hour'
            WHEN hour_of_day < 16 THEN '4_hour' WHEN hour_of_day < 20 THEN '5_hour' WHEN hour_of_day < 24 THEN '6_hour' END AS time_bin,
       count(*) AS n, CAST(count(f.fine) AS BIGINT) AS n_priced, coalesce(sum(f.fine), 0)::DOUBLE AS amount
FROM h LEFT JOIN fine_lookup f ON h.violation_code = f.violation_code
GROUP BY 1
