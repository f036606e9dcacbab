SELECT id_personalmedico, count(*) FILTER (estado = 'Completada') AS total
FROM personalmedico LEFT JOIN cita ON id_medico = id_personalmedico
GROUP BY ALL
