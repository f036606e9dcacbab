SELECT id_persona, coalesce(sum(pago), 0)::DECIMAL(20, 2) AS total
FROM (SELECT DISTINCT id_persona FROM solicitud)
LEFT JOIN cita USING (id_persona)
LEFT JOIN detallecita USING (id_cita)
GROUP BY ALL
