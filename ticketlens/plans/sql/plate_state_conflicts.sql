SELECT plate_id,
       count(DISTINCT CASE WHEN registration_state IS NOT NULL AND registration_state <> '99' THEN registration_state END) AS n_states,
       count(*) AS n
FROM tickets
WHERE plate_id IS NOT NULL AND plate_id <> 'BLANKPLATE'
GROUP BY plate_id
HAVING n_states >= 2
