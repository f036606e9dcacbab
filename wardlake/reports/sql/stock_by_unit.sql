SELECT unit.nombre AS unidad, sum(stock)::BIGINT AS totalstock
FROM inventario JOIN catalogo unit ON unit.tabla = 'unidad' AND unit.id = id_unidad
WHERE inventario.tabla = 'almacen'
GROUP BY ALL
