WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
h AS (SELECT violation_code, CASE WHEN regexp_full_match(violation_time, '(0[0-9]|1[0-2])[0-5][0-9][AP]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) % 12 + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END AS hour FROM y),
c AS (SELECT violation_code, hour, count(*) AS c FROM h WHERE hour IS NOT NULL AND violation_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT violation_code, hour,
             sum(c) OVER (PARTITION BY violation_code ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(c) OVER (PARTITION BY violation_code) AS n
      FROM c)
SELECT violation_code, CAST(max(n) AS BIGINT) AS n, CAST(min(hour) AS INTEGER) AS median_hour
FROM r
WHERE cum * 2 >= n
GROUP BY violation_code
