SELECT id_especialidad,
       (row_number() OVER (specialty ORDER BY count(DISTINCT id_receta) DESC, id_medicamento))::INT AS place,
       id_medicamento, count(DISTINCT id_receta) AS prescriptions,
       count(DISTINCT cita.id_persona) AS patients,
       count(DISTINCT id_receta) / sum(count(DISTINCT id_receta)) OVER specialty AS share
FROM receta
JOIN detallecita USING (id_detallecita)
JOIN cita USING (id_cita)
JOIN personalmedico ON id_personalmedico = id_medico
WHERE id_especialidad IS NOT NULL AND id_medicamento IS NOT NULL
GROUP BY id_especialidad, id_medicamento
WINDOW specialty AS (PARTITION BY id_especialidad)
QUALIFY place <= 10
