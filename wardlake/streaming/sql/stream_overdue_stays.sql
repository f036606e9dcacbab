WITH discharges AS (
-- include writes/discharge_patients
), closings AS (
    SELECT DISTINCT id_hospitalizacion, emitida AS closed_at
    FROM solicitudalta WHERE seq IN (SELECT seq FROM discharges WHERE status = 'accepted')
)
SELECT id_hospitalizacion, id_paciente, id_habitacion, (fechaingreso + 30)::TIMESTAMP AS due_at,
       closed_at, CASE WHEN closed_at IS NULL THEN 'open' ELSE 'resolved' END AS status
FROM hospitalizacion LEFT JOIN closings USING (id_hospitalizacion)
WHERE fechaalta IS NULL AND (closed_at IS NULL OR closed_at > due_at)
  AND due_at <= (SELECT greatest(max(emitida), TIMESTAMP '2025-07-01 12:00:00') FROM solicitudalta)
