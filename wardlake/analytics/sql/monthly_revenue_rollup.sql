WITH
-- include sources/logical_tables
, described AS (
    SELECT date_trunc('month', fechahora)::DATE AS m, especialidad.nombre AS e, metodopago.nombre AS p,
           pago, unnest([0, 1, 2, 3]) AS level
    FROM detallecita
    LEFT JOIN cita USING (id_cita)
    LEFT JOIN personalmedico ON id_personalmedico = id_medico
    LEFT JOIN especialidad USING (id_especialidad)
    LEFT JOIN metodopago USING (id_metodopago)
)
SELECT level, if(level >= 1, m, NULL) AS month, if(level >= 2, e, NULL) AS especialidad,
       if(level >= 3, p, NULL) AS metodopago, count(*) AS charges,
       coalesce(sum(pago), 0)::DECIMAL(20, 2) AS revenue
FROM described
GROUP BY 1, 2, 3, 4
