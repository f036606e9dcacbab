SELECT date_trunc('month', fechahora)::DATE AS month, id_medicamento, count(*) AS prescriptions,
       coalesce(sum(cantidad), 0)::BIGINT AS units
FROM (SELECT DISTINCT * FROM receta) JOIN detallecita USING (id_detallecita) JOIN cita USING (id_cita)
WHERE fechahora IS NOT NULL AND id_medicamento IS NOT NULL
GROUP BY ALL
