WITH
-- include writes/checked_requests
, all_charges AS (
    SELECT id_cita, pago, false AS is_new FROM detallecita
    UNION ALL
    SELECT id_cita, money, true FROM committed WHERE target = 'detallecita'
)
SELECT id_persona, count(*) AS charges, sum(pago)::DECIMAL(20, 2) AS total,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM all_charges JOIN cita USING (id_cita)
WHERE pago IS NOT NULL AND id_persona IS NOT NULL
GROUP BY id_persona
