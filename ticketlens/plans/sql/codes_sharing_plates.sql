WITH t AS (
    SELECT DISTINCT plate_id, violation_code AS code FROM tickets
    WHERE regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(issue_date, '%Y-%m-%d')) = 2017
      AND violation_code IS NOT NULL AND plate_id <> 'BLANKPLATE'
), c AS (SELECT code, count(*) AS n FROM t GROUP BY 1), p AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS n_plates FROM t a JOIN t b ON a.plate_id = b.plate_id AND a.code < b.code GROUP BY 1, 2
)
SELECT code_a, code_b, n_plates, n_plates * (SELECT count(DISTINCT plate_id) FROM t) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.code = code_a JOIN c cb ON cb.code = code_b
