WITH f AS (
    SELECT violation_code, fine_high_density, fine_other, (SELECT avg(x) FROM unnest([fine_high_density, fine_other]) u(x)) AS fine FROM fines
), t AS (
    SELECT borough, violation_code FROM tickets LEFT JOIN precincts ON precinct = violation_precinct
    WHERE regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(issue_date, '%Y-%m-%d')) = 2017
)
SELECT borough, violation_code, count(*) AS n,
       sum(coalesce(CASE WHEN borough = 'MANHATTAN' THEN fine_high_density WHEN borough IS NOT NULL THEN fine_other END, fine)) AS area_amount,
       sum(fine) AS average_amount
FROM t LEFT JOIN f USING (violation_code) GROUP BY ALL
