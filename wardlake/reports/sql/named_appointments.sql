named AS (
    SELECT a.*, pat.nombre AS paciente, pat.apellidopaterno, doc.nombre AS medico,
           doc.apellidopaterno AS apellido_medico
    FROM (SELECT *, fechahora = max(fechahora) OVER (PARTITION BY id_persona) AS is_latest FROM cita) a
    JOIN persona pat USING (id_persona)
    JOIN personalmedico staff ON staff.id_personalmedico = a.id_medico
    JOIN persona doc ON doc.id_persona = staff.id_persona
)
