-- Each request once, with its literals read and `valid` telling whether its row keeps the rules.
parsed AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(desde, ' *\d{4}-\d\d-\d\d *') AND desde NOT LIKE '%0000-%'
             THEN try_cast(desde AS DATE) END AS date_from,
        CASE WHEN regexp_full_match(hasta, ' *\d{4}-\d\d-\d\d *') AND hasta NOT LIKE '%0000-%'
             THEN try_cast(hasta AS DATE) END AS date_to,
        CASE WHEN regexp_full_match(desde, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                  AND desde NOT LIKE '%0000-%'
             THEN try_cast(trim(desde, ' ') AS TIMESTAMP) END AS moment,
        CASE WHEN regexp_full_match(desde, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
             THEN trim(desde, ' ') END AS time_from,
        CASE WHEN regexp_full_match(hasta, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
             THEN trim(hasta, ' ') END AS time_to,
        CASE WHEN regexp_full_match(importe, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(round(
            try_cast(regexp_extract(importe, '[+-]?\d+(\.\d{1,3})?') AS DECIMAL(30, 3)), 2
        ) AS DECIMAL(10, 2)) END AS money,
        CASE operacion
            WHEN 'RegistrarEspecialidad' THEN 'especialidad'
            WHEN 'InsertarEspecialidad' THEN 'especialidad'
            WHEN 'AgregarMetodoPago' THEN 'metodopago'
            WHEN 'AsignarContactoPersona' THEN 'personacontacto'
            WHEN 'HospitalizarPaciente' THEN 'hospitalizacion'
            WHEN 'RegistrarHospitalizacion' THEN 'hospitalizacion'
            WHEN 'RegistrarResultadoExamen' THEN 'resultadoexamen'
            WHEN 'AsignarTurnoPersonal' THEN 'personalmedico'
            WHEN 'insert_cita' THEN 'cita'
            WHEN 'insert_detallecita' THEN 'detallecita'
            WHEN 'insert_contratacion' THEN 'contratacion'
            WHEN 'insert_turno' THEN 'turno'
        END AS target
    FROM solicitud
),
highest(target, highest_id) AS (
    SELECT tabla, max(id) FROM catalogo WHERE tabla IN ('especialidad', 'metodopago', 'turno') GROUP BY 1
    UNION ALL SELECT 'personacontacto', max(id_personacontacto) FROM personacontacto
    UNION ALL SELECT 'hospitalizacion', max(id_hospitalizacion) FROM hospitalizacion
    UNION ALL SELECT 'resultadoexamen', max(id_resultadoexamen) FROM resultadoexamen
    UNION ALL SELECT 'cita', max(id_cita) FROM cita
    UNION ALL SELECT 'detallecita', max(id_detallecita) FROM detallecita
    UNION ALL SELECT 'contratacion', max(e.id_contratacion)
              FROM (SELECT unnest(contrataciones) AS e FROM personalmedico)
),
requests AS (
    SELECT parsed.*, coalesce(highest_id, 0) AS highest_id,
        id_medico IN (SELECT id_personalmedico FROM personalmedico) IS TRUE AS known_doctor,
        CASE target
            WHEN 'especialidad' THEN length(texto) <= 50
            WHEN 'metodopago' THEN length(texto) <= 50
            WHEN 'personacontacto' THEN
                (id_persona IS NULL OR id_persona IN (SELECT id_persona FROM persona))
                AND (id_contacto IS NULL OR id_contacto IN (SELECT id_contacto FROM personacontacto))
                AND date_from IS NOT NULL AND (hasta IS NULL OR date_to >= date_from)
            WHEN 'hospitalizacion' THEN
                id_persona IN (SELECT id_persona FROM persona) AND date_from IS NOT NULL
                AND id_medico IN (SELECT id_personalmedico FROM personalmedico)
                AND id_habitacion IN (SELECT id_habitacion FROM habitacion)
            WHEN 'resultadoexamen' THEN
                id_persona IN (SELECT id_persona FROM persona) AND texto IS NOT NULL
                AND id_catalogo IN (SELECT id FROM catalogo WHERE tabla = 'tipoexamen')
            WHEN 'personalmedico' THEN id_catalogo IN (SELECT id FROM catalogo WHERE tabla = 'turno')
            WHEN 'cita' THEN
                id_persona IN (SELECT id_persona FROM persona) AND texto IS NOT NULL
                AND id_medico IN (SELECT id_personalmedico FROM personalmedico) AND moment IS NOT NULL
            WHEN 'detallecita' THEN
                id_cita IN (SELECT id_cita FROM cita) AND texto IS NOT NULL AND money IS NOT NULL
                AND id_catalogo IN (SELECT id FROM catalogo WHERE tabla = 'metodopago')
            WHEN 'contratacion' THEN
                id_medico IN (SELECT id_personalmedico FROM personalmedico) AND money IS NOT NULL
                AND date_from IS NOT NULL AND (hasta IS NULL OR date_to >= date_from)
            WHEN 'turno' THEN length(texto) <= 50 AND time_from IS NOT NULL AND time_to IS NOT NULL
        END IS TRUE AS valid
    FROM parsed LEFT JOIN highest USING (target)
    WHERE target IS NOT NULL
),
-- The valid requests, with the id that each gets if its operation is applied alone.
stored AS (
    SELECT *, highest_id + row_number() OVER (PARTITION BY operacion ORDER BY seq) AS new_id
    FROM requests WHERE valid
),
committed AS (
    FROM requests WHERE operacion LIKE 'insert%'
    QUALIFY bool_and(valid) OVER (PARTITION BY operacion, lote)
),
room_holders AS (
    SELECT requests.* FROM requests JOIN habitacion USING (id_habitacion)
    WHERE operacion = 'RegistrarHospitalizacion' AND valid AND disponible
    QUALIFY seq = min(seq) OVER (PARTITION BY id_habitacion)
)
