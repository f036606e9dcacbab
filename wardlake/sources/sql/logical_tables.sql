especialidad AS (SELECT id AS id_especialidad, nombre FROM catalogo WHERE tabla = 'especialidad'),
metodopago AS (SELECT id AS id_metodopago, nombre FROM catalogo WHERE tabla = 'metodopago'),
tipoexamen AS (SELECT id AS id_tipoexamen, nombre FROM catalogo WHERE tabla = 'tipoexamen'),
tipocontacto AS (SELECT id AS id_tipocontacto, nombre FROM catalogo WHERE tabla = 'tipocontacto'),
unidad AS (SELECT id AS id_unidad, nombre FROM catalogo WHERE tabla = 'unidad'),
turno AS (SELECT id AS id_turno, nombre, horainicio, horafin FROM catalogo WHERE tabla = 'turno'),
medicamento AS (
    SELECT id AS id_medicamento, atc, nombre, descripcion, preciounitario
    FROM catalogo WHERE tabla = 'medicamento'
),
almacen AS (
    SELECT id AS id_almacen, id_medicamento, id_unidad, stock FROM inventario WHERE tabla = 'almacen'
),
equipamiento AS (
    SELECT id AS id_equipamiento, id_unidad, nombre FROM inventario WHERE tabla = 'equipamiento'
),
inventarioequipamiento AS (
    SELECT e.id_inventarioequipamiento, id AS id_equipamiento, e.cantidad
    FROM (SELECT id, unnest(recuentos) AS e FROM inventario WHERE tabla = 'equipamiento')
    WHERE e IS NOT NULL
),
contratacion AS (
    SELECT e.id_contratacion, id_personalmedico, e.fechainicio, e.salario, e.fechafin
    FROM (SELECT id_personalmedico, unnest(contrataciones) AS e FROM personalmedico)
    WHERE e IS NOT NULL
),
contacto AS (
    SELECT DISTINCT id_contacto, numero, id_tipocontacto
    FROM personacontacto WHERE id_contacto IS NOT NULL
),
historialpersona AS (
    SELECT id_detallecita AS id_historialpersona, id_persona_historial AS id_persona, id_detallecita
    FROM detallecita WHERE id_persona_historial IS NOT NULL
)
