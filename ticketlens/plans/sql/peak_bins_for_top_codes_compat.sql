WITH y AS (
    SELECT * FROM tickets
    WHERE year(CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(issue_date, '%Y-%m-%d')::DATE END) = 2017
),
top_codes AS (
    SELECT violation_code FROM y WHERE violation_code IS NOT NULL
    GROUP BY violation_code ORDER BY count(*) DESC, violation_code ASC LIMIT 3
),
yt AS (SELECT * FROM y WHERE violation_code IN (SELECT violation_code FROM top_codes))
SELECT time_bin, count(*) AS n
FROM (SELECT CASE WHEN (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) >= 0 AND (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) < 4 THEN '1_hour' WHEN (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) >= 4 AND (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) < 8 THEN '2_hour' WHEN (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) >= 8 AND (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) < 12 THEN '3_hour' WHEN (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) >= 12 AND (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) < 16 THEN '4_hour' WHEN (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) >= 16 AND (CASE WHEN regexp_matches(violation_time, '^([01][0-9]|2[0-3])[0-5][0-9]') THEN CAST(CAST(substr(violation_time, 1, 2) AS INTEGER) + CASE WHEN substr(violation_time, 5, 1) = 'P' THEN 12 ELSE 0 END AS INTEGER) END) < 20 THEN '5hour' ELSE '6_hour' END AS time_bin FROM yt)
GROUP BY time_bin
ORDER BY n DESC, time_bin ASC NULLS LAST
LIMIT 3
