WITH alike(table_name, ids) AS (
    SELECT 'cita', list(id_cita) FROM cita GROUP BY id_persona, id_medico, estado, fechahora
    UNION ALL
    SELECT 'detallecita', list(id_detallecita) FROM detallecita
    GROUP BY id_cita, motivo, id_metodopago, pago
    UNION ALL
    SELECT 'receta', list(DISTINCT id_receta) FROM receta
    GROUP BY id_detallecita, id_medicamento, cantidad, dosis
    UNION ALL
    SELECT 'hospitalizacion', list(id_hospitalizacion) FROM hospitalizacion
    GROUP BY id_paciente, id_habitacion, id_medico, fechaingreso
    UNION ALL
    SELECT 'personacontacto', list(id_personacontacto) FROM personacontacto
    GROUP BY id_persona, id_contacto, fechainicio, fechafin
)
SELECT table_name, list_min(ids) AS first_id, list_max(ids) AS last_id, len(ids) AS entries
FROM alike
WHERE len(ids) > 1
