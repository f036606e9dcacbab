SELECT id AS id_especialidad, nombre
FROM catalogo
WHERE tabla = 'especialidad' AND nombre = 'Neurología'
