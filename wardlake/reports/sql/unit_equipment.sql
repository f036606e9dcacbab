WITH
-- include sources/logical_tables
SELECT unidad.nombre AS unidad, equipamiento.nombre AS equipamiento, cantidad
FROM inventarioequipamiento JOIN equipamiento USING (id_equipamiento) JOIN unidad USING (id_unidad)
