WITH
-- include writes/checked_requests
, decided AS (
    SELECT *, CASE
        WHEN operacion = 'RegistrarHospitalizacion' AND (
            NOT EXISTS (FROM habitacion h WHERE h.id_habitacion = r.id_habitacion AND disponible)
            OR EXISTS (FROM stored s WHERE s.target = 'hospitalizacion'
                       AND s.id_habitacion = r.id_habitacion AND s.seq < r.seq)
        ) THEN 'room_unavailable'
        WHEN target = 'personalmedico' AND NOT known_doctor THEN 'no_op'
        WHEN valid THEN 'accepted'
        ELSE 'constraint_violation'
    END AS status
    FROM requests r
    WHERE operacion NOT LIKE 'insert%'
)
SELECT seq, operacion, status,
       CASE WHEN status = 'accepted' AND target <> 'personalmedico'
            THEN highest_id + row_number() OVER (PARTITION BY target, status ORDER BY seq) END AS new_id
FROM decided
