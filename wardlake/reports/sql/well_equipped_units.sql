SELECT unit.nombre AS unidad, count(*) AS totalequipos
FROM inventario JOIN catalogo unit ON unit.tabla = 'unidad' AND unit.id = id_unidad
WHERE inventario.tabla = 'equipamiento'
GROUP BY ALL
HAVING totalequipos > 5
