WITH
-- include sources/logical_tables
, recent AS (
    SELECT DISTINCT receta.* FROM receta JOIN detallecita USING (id_detallecita) JOIN cita USING (id_cita)
    WHERE fechahora::DATE BETWEEN DATE '2025-04-02' AND DATE '2025-06-30'
),
drugs AS (
    SELECT id_medicamento, nombre,
        (SELECT coalesce(sum(stock), 0)::BIGINT FROM almacen
         WHERE id_medicamento = m.id_medicamento) AS stock,
        (SELECT coalesce(sum(cantidad), 0)::BIGINT FROM recent
         WHERE id_medicamento = m.id_medicamento) AS recent_units
    FROM medicamento m
)
SELECT *, CASE WHEN recent_units > 0 THEN 90 * stock / recent_units END AS days_of_cover FROM drugs
