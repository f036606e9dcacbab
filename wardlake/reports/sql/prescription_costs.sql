SELECT DISTINCT id_receta, nombre, cantidad, preciounitario,
       (cantidad * preciounitario::DECIMAL(21, 2))::DECIMAL(21, 2) AS total
FROM receta JOIN catalogo ON tabla = 'medicamento' AND id = id_medicamento
