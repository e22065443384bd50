WITH y AS (
    SELECT violation_code, CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour_of_day
    FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
), c AS (
    SELECT violation_code, hour_of_day, count(*) AS n
    FROM y
    WHERE violation_code IS NOT NULL AND hour_of_day IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY violation_code ORDER BY n DESC, hour_of_day ASC) AS rn,
           sum(n) OVER (PARTITION BY violation_code) AS n_code
    FROM c
)
SELECT violation_code, hour_of_day AS peak_hour, n AS n_peak, CAST(n_code AS BIGINT) AS n_code, n / n_code AS peak_share
FROM r
WHERE rn = 1
