WITH t AS (
    SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY ingested_at DESC) = 1
), v AS (
    SELECT plate_id, CASE WHEN registration_state <> '99' AND trim(registration_state, ' ') <> '' THEN registration_state END AS s,
           nullif(upper(trim(vehicle_make, ' ')), '') AS m, nullif(upper(trim(vehicle_body_type, ' ')), '') AS b
    FROM t WHERE plate_id <> 'BLANKPLATE'
), vs AS (
    SELECT plate_id, s FROM v WHERE s IS NOT NULL GROUP BY plate_id, s
    QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY count(*) DESC, s) = 1
), vm AS (
    SELECT plate_id, m FROM v WHERE m IS NOT NULL GROUP BY plate_id, m
    QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY count(*) DESC, m) = 1
), vb AS (
    SELECT plate_id, b FROM v WHERE b IS NOT NULL GROUP BY plate_id, b
    QUALIFY row_number() OVER (PARTITION BY plate_id ORDER BY count(*) DESC, b) = 1
)
SELECT v.plate_id, vs.s AS registration_state, vm.m AS vehicle_make, vb.b AS vehicle_body_type, count(*) AS n,
       count(*) FILTER (v.s <> vs.s OR v.m <> vm.m OR v.b <> vb.b) AS n_conflicting
FROM v LEFT JOIN vs USING (plate_id) LEFT JOIN vm USING (plate_id) LEFT JOIN vb USING (plate_id) GROUP BY ALL
