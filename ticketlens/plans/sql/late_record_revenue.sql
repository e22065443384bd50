WITH t AS (
    SELECT summons_number, arg_max({'d': issue_date, 'c': violation_code}, ingested_at) AS r, min(ingested_at) AS arrived
    FROM tickets GROUP BY 1
), d AS (
    SELECT CASE WHEN regexp_full_match(r.d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(r.d, '%Y-%m-%d')::DATE END AS day,
           r.c AS violation_code, arrived
    FROM t
), f AS (
    SELECT violation_code, (coalesce(fine_high_density, fine_other) + coalesce(fine_other, fine_high_density)) / 2.0 AS fine FROM fines
), p AS (
    SELECT day, coalesce(fine, 0) AS fine, epoch_us(arrived) >= epoch_us(CAST(day + 30 AS TIMESTAMP)) AS late
    FROM d LEFT JOIN f USING (violation_code) WHERE day IS NOT NULL
)
SELECT CAST(year(day) AS INT) AS issue_year, CAST(month(day) AS INT) AS issue_month, count(*) AS n, sum(fine)::DOUBLE AS amount,
       sum(CASE WHEN late THEN fine ELSE 0 END)::DOUBLE AS late_amount,
       sum(CASE WHEN late THEN fine ELSE 0 END) / nullif(sum(fine), 0) AS late_share
FROM p GROUP BY 1, 2
