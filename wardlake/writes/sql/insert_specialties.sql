WITH
-- include writes/checked_requests
SELECT new_id AS id_especialidad, texto AS nombre, seq
FROM stored WHERE operacion = 'InsertarEspecialidad' AND texto = 'Neurología'
UNION ALL
SELECT id, nombre, NULL FROM catalogo WHERE tabla = 'especialidad' AND nombre = 'Neurología'
