WITH l AS (SELECT DISTINCT summons_number, issued_on, violation_code FROM issuance_log), days AS (
    SELECT unnest(generate_series(min(issued_on)::TIMESTAMP, max(issued_on)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS issued_on FROM l
), codes AS (SELECT DISTINCT violation_code FROM l WHERE violation_code IS NOT NULL
), counts AS (SELECT issued_on, violation_code, count(*) AS n FROM l GROUP BY ALL
), daily AS (
    SELECT issued_on, violation_code, coalesce(n, 0) AS n FROM days CROSS JOIN codes LEFT JOIN counts USING (issued_on, violation_code)
), usual AS (
    SELECT a.issued_on, a.violation_code, a.n, median(b.n) AS usual_n
    FROM daily a JOIN daily b ON a.violation_code = b.violation_code AND abs(a.issued_on - b.issued_on) IN (7, 14, 21, 28) GROUP BY ALL
)
FROM usual WHERE abs(n - usual_n) > 3 * sqrt(greatest(usual_n, 1))
