table_names(table_name) AS (
    SELECT unnest([
        'especialidad', 'metodopago', 'tipoexamen', 'tipocontacto', 'unidad', 'turno', 'medicamento',
        'persona', 'contacto', 'personacontacto', 'personalmedico', 'contratacion', 'cita',
        'detallecita', 'historialpersona', 'receta', 'almacen', 'equipamiento',
        'inventarioequipamiento', 'habitacion', 'hospitalizacion', 'resultadoexamen'
    ])
),
-- Each different row once. `bad` covers every rule but the unique columns.
input_rows AS (
    SELECT table_name, row_key,
           (row_key IS NULL OR count(*) OVER (PARTITION BY table_name, row_key) > 1 OR other_fault
            OR true IN map_values(required) OR true IN map_values(lengths)
            OR EXISTS (FROM dangling d WHERE d.table_name = c.table_name AND d.row_key = c.row_key)
           ) IS TRUE AS bad
    FROM (SELECT DISTINCT ON (table_name, row_key, content) * FROM cells) c
)
