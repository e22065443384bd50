SELECT summons_number, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_versions
FROM tickets
GROUP BY summons_number
HAVING count(*) >= 2
