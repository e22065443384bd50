WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
)
SELECT (SELECT count(*) FROM y) AS n_rows,
       (SELECT count(DISTINCT summons_number) FROM y) AS n_distinct_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM y)) AS n_distinct_rows
