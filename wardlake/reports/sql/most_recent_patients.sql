WITH
-- include reports/named_appointments
SELECT min(paciente || ' ' || apellidopaterno) AS paciente, min(fechahora) AS fechaultimacita,
       min(medico || ' ' || apellido_medico) AS medico, count(*) AS totalcitas
FROM named
WHERE is_latest
GROUP BY id_persona, id_medico
ORDER BY fechaultimacita DESC, id_persona, id_medico
LIMIT 10
