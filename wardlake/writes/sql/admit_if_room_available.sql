WITH
-- include writes/checked_requests
, holders AS (SELECT *, highest_id + row_number() OVER (ORDER BY seq) AS new_id FROM room_holders)
SELECT r.seq, id_habitacion,
       CASE WHEN disponible IS NOT TRUE OR h.seq < r.seq THEN 'room_unavailable'
            WHEN r.valid THEN 'accepted' ELSE 'constraint_violation' END AS status,
       CASE WHEN h.seq = r.seq THEN new_id END AS id_hospitalizacion,
       CASE WHEN h.seq = r.seq THEN r.date_from END AS fechaingreso
FROM requests r LEFT JOIN habitacion USING (id_habitacion) LEFT JOIN holders h USING (id_habitacion)
WHERE r.operacion = 'RegistrarHospitalizacion'
