WITH y AS (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS day
    FROM tickets
    WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
), d AS (
    SELECT plate_id, day, count(DISTINCT summons_number) AS n
    FROM y
    WHERE year(day) = 2017
    GROUP BY 1, 2
), g AS (
    SELECT plate_id, day, n, lag(day) OVER (PARTITION BY plate_id ORDER BY day) AS prev
    FROM d
), e AS (
    SELECT plate_id, CAST(datediff('day', prev, day) AS INTEGER) AS gap_days, 1 AS cnt FROM g WHERE prev IS NOT NULL
    UNION ALL
    SELECT plate_id, 0 AS gap_days, n - 1 AS cnt FROM g WHERE n > 1
)
SELECT gap_days, CAST(sum(cnt) AS BIGINT) AS n_tickets, count(DISTINCT plate_id) AS n_plates
FROM e
GROUP BY 1
