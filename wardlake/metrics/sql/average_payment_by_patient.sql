SELECT id_persona, coalesce(sum(pago)::DOUBLE / count(pago), 0) AS promedio
FROM persona LEFT JOIN cita USING (id_persona) LEFT JOIN detallecita USING (id_cita)
GROUP BY ALL
