WITH
-- include writes/checked_requests
SELECT id_personalmedico, d.id_persona, id_especialidad,
       coalesce(last(id_catalogo ORDER BY seq) FILTER (valid), d.id_turno) AS id_turno,
       count(*) FILTER (valid) AS accepted_calls, count(*) FILTER (NOT valid) AS rejected_calls
FROM personalmedico d
LEFT JOIN requests ON operacion = 'AsignarTurnoPersonal' AND id_medico = id_personalmedico
GROUP BY id_personalmedico, d.id_persona, id_especialidad, d.id_turno
