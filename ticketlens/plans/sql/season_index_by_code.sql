WITH l AS (SELECT DISTINCT summons_number, issued_on, violation_code FROM issuance_log), days AS (
    SELECT unnest(generate_series(min(issued_on)::TIMESTAMP, max(issued_on)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM l
), seasons AS (
    SELECT m, s FROM (VALUES (1, 'Winter'), (2, 'Winter'), (3, 'Spring'), (4, 'Spring'), (5, 'Spring'), (6, 'Summer'), (7, 'Summer'),
                             (8, 'Summer'), (9, 'Autumn'), (10, 'Autumn'), (11, 'Autumn'), (12, 'Winter')) x(m, s)
), covered AS (SELECT s AS season, count(*) AS n_days FROM days JOIN seasons ON month(day) = m GROUP BY 1
), counts AS (SELECT violation_code, s AS season, count(*) AS n FROM l JOIN seasons ON month(issued_on) = m GROUP BY 1, 2
), codes AS (SELECT violation_code, count(*) AS n_all FROM l WHERE violation_code IS NOT NULL GROUP BY 1)
SELECT season, violation_code, coalesce(n, 0) AS n, n_days,
       coalesce(n, 0) / n_days / (n_all / (SELECT count(*) FROM days)) AS season_index
FROM codes CROSS JOIN covered LEFT JOIN counts USING (violation_code, season)
