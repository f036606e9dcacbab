WITH
-- include sources/logical_tables
SELECT id_unidad, coalesce(sum(stock), 0)::BIGINT AS total
FROM unidad LEFT JOIN almacen USING (id_unidad)
GROUP BY ALL
