SELECT id_cita, count(DISTINCT id_receta) AS total
FROM cita LEFT JOIN detallecita USING (id_cita) LEFT JOIN receta USING (id_detallecita)
GROUP BY ALL
