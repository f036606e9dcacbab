WITH calls AS (
    SELECT DISTINCT seq, c.id_hospitalizacion, id_habitacion,
           h.id_hospitalizacion IS NOT NULL AS known, fechaalta IS NULL AS is_open,
           CASE WHEN regexp_full_match(fecha, ' *\d{4}-\d\d-\d\d *') AND fecha NOT LIKE '%0000-%'
                THEN try_cast(fecha AS DATE) END AS parsed,
           parsed >= coalesce(fechaingreso, parsed) AS valid
    FROM solicitudalta c LEFT JOIN hospitalizacion h ON h.id_hospitalizacion = c.id_hospitalizacion
), decided AS (
    SELECT *, CASE
        WHEN NOT known THEN 'unknown_stay'
        WHEN NOT is_open OR EXISTS (
            FROM calls e WHERE e.id_hospitalizacion = c.id_hospitalizacion AND e.seq < c.seq AND e.valid
        ) THEN 'already_discharged'
        WHEN valid THEN 'accepted'
        ELSE 'constraint_violation'
    END AS status
    FROM calls c
)
SELECT seq, id_hospitalizacion, status, CASE WHEN status = 'accepted' THEN parsed END AS fechaalta,
       id_habitacion,
       status = 'accepted' AND EXISTS (FROM habitacion r WHERE r.id_habitacion = d.id_habitacion)
       AND row_number() OVER (PARTITION BY id_habitacion, status ORDER BY seq) = (
           SELECT count(*) FROM hospitalizacion h
           WHERE h.id_habitacion = d.id_habitacion AND h.fechaalta IS NULL
       ) AS room_freed
FROM decided d
