WITH
-- include writes/checked_requests
SELECT new_id AS id_metodopago, texto AS nombre, seq FROM stored WHERE operacion = 'AgregarMetodoPago'
UNION ALL
SELECT id, nombre, NULL FROM catalogo WHERE tabla = 'metodopago'
