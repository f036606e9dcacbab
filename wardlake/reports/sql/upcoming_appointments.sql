SELECT nombre, fechahora
FROM persona JOIN cita USING (id_persona)
WHERE fechahora > TIMESTAMP '2025-07-01 12:00:00'
