WITH t AS (
    SELECT CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END AS issue_day, timezone('UTC', ingested_at) AS arrived FROM tickets
)
SELECT CAST(year(arrived) AS INTEGER) AS ingest_year, CAST(month(arrived) AS INTEGER) AS ingest_month, count(*) AS n,
       CAST(count_if(issue_day IS NULL) AS BIGINT) AS n_no_day,
       CAST(count_if(issue_day IS NOT NULL AND arrived >= CAST(issue_day AS TIMESTAMP) + INTERVAL 30 DAYS) AS BIGINT) AS n_late
FROM t
GROUP BY 1, 2
