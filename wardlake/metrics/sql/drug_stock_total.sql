WITH
-- include sources/logical_tables
SELECT id_medicamento, coalesce(sum(stock), 0)::BIGINT AS total
FROM medicamento LEFT JOIN almacen USING (id_medicamento)
GROUP BY ALL
