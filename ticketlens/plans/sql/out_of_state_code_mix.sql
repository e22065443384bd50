WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
      AND registration_state IS NOT NULL AND registration_state <> '99' AND violation_code IS NOT NULL
), c AS (
    SELECT violation_code,
           CAST(count_if(registration_state = 'NY') AS BIGINT) AS n_home,
           CAST(count_if(registration_state <> 'NY') AS BIGINT) AS n_out
    FROM y
    GROUP BY 1
), s AS (
    SELECT violation_code, n_home, n_out,
           n_home / sum(n_home) OVER () AS home_share,
           n_out / sum(n_out) OVER () AS out_share
    FROM c
)
SELECT violation_code, n_home, n_out, home_share, out_share,
       CASE WHEN home_share > 0 THEN out_share / home_share END AS ratio
FROM s
