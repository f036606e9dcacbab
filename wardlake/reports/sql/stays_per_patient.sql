SELECT nombre, apellidopaterno,
       (SELECT count(*) FROM hospitalizacion WHERE id_paciente = id_persona) AS veceshospitalizado
FROM persona
WHERE id_persona IN (SELECT id_paciente FROM hospitalizacion)
