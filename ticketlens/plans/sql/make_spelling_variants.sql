WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
c AS (SELECT vehicle_make, count(*) AS n FROM y WHERE vehicle_make IS NOT NULL GROUP BY vehicle_make),
m AS (SELECT upper(trim(vehicle_make)) AS make_normal, vehicle_make, n FROM c)
SELECT make_normal, vehicle_make, n
FROM m
QUALIFY count(*) OVER (PARTITION BY make_normal) >= 2
