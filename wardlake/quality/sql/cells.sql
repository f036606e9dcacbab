-- Every row of the 22 tables, with its key and the cells that each kind of rule is about.
-- `content` tells different rows apart; `links` holds column, value and parent table.
cells(table_name, row_key, content, required, lengths, links, other_fault) AS (
    SELECT 'contacto', id_contacto, t::VARCHAR,
           MAP {'numero': numero IS NULL, 'id_tipocontacto': id_tipocontacto IS NULL},
           MAP {'numero': length(numero) > 255},
           [{'col': 'id_tipocontacto', 'id': id_tipocontacto, 'parent': 'tipocontacto'}], false
    FROM contacto t
    UNION ALL
    SELECT tabla, id, nombre, MAP {'nombre': nombre IS NULL},
           MAP {'nombre': length(nombre) > CASE WHEN tabla IN ('especialidad', 'metodopago') THEN 50
                                                WHEN tabla = 'tipocontacto' THEN 255 ELSE 100 END},
           NULL, false
    FROM catalogo WHERE tabla IN ('especialidad', 'metodopago', 'tipoexamen', 'tipocontacto', 'unidad')
    UNION ALL
    SELECT 'turno', id_turno, t::VARCHAR,
           MAP {'nombre': nombre IS NULL, 'horainicio': horainicio IS NULL, 'horafin': horafin IS NULL},
           MAP {'nombre': length(nombre) > 50}, NULL,
           NOT regexp_full_match(horainicio, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
           OR NOT regexp_full_match(horafin, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
    FROM turno t
    UNION ALL
    SELECT 'medicamento', id_medicamento, t::VARCHAR,
           MAP {'atc': atc IS NULL, 'nombre': nombre IS NULL, 'descripcion': descripcion IS NULL,
                'preciounitario': preciounitario IS NULL},
           MAP {'atc': length(atc) > 150, 'nombre': length(nombre) > 100}, NULL, false
    FROM medicamento t
    UNION ALL
    SELECT 'persona', id_persona, t::VARCHAR,
           MAP {'nombre': nombre IS NULL, 'apellidopaterno': apellidopaterno IS NULL},
           MAP {'ci': length(ci) > 50, 'nombre': length(nombre) > 100, 'genero': length(genero) > 100,
                'apellidopaterno': length(apellidopaterno) > 100,
                'apellidomaterno': length(apellidomaterno) > 100},
           NULL, genero NOT IN ('Masculino', 'Femenino', 'Otro')
    FROM persona t
    UNION ALL
    SELECT 'personacontacto', id_personacontacto, t::VARCHAR,
           MAP {'fechainicio': fechainicio IS NULL}, NULL,
           [('id_persona', id_persona, 'persona'), ('id_contacto', id_contacto, 'contacto')],
           fechafin < fechainicio
    FROM personacontacto t
    UNION ALL
    SELECT 'personalmedico', id_personalmedico, t::VARCHAR,
           MAP {'id_persona': id_persona IS NULL, 'id_especialidad': id_especialidad IS NULL,
                'id_turno': id_turno IS NULL}, NULL,
           [('id_persona', id_persona, 'persona'), ('id_especialidad', id_especialidad, 'especialidad'),
            ('id_turno', id_turno, 'turno')], false
    FROM personalmedico t
    UNION ALL
    SELECT 'contratacion', id_contratacion, t::VARCHAR,
           MAP {'id_personalmedico': id_personalmedico IS NULL, 'fechainicio': fechainicio IS NULL,
                'salario': salario IS NULL}, NULL,
           [('id_personalmedico', id_personalmedico, 'personalmedico')], fechafin < fechainicio
    FROM contratacion t
    UNION ALL
    SELECT 'cita', id_cita, t::VARCHAR,
           MAP {'id_persona': id_persona IS NULL, 'id_medico': id_medico IS NULL,
                'estado': estado IS NULL, 'fechahora': fechahora IS NULL}, NULL,
           [('id_persona', id_persona, 'persona'), ('id_medico', id_medico, 'personalmedico')], false
    FROM cita t
    UNION ALL
    SELECT 'detallecita', id_detallecita, t::VARCHAR,
           MAP {'id_cita': id_cita IS NULL, 'motivo': motivo IS NULL,
                'id_metodopago': id_metodopago IS NULL, 'pago': pago IS NULL}, NULL,
           [('id_cita', id_cita, 'cita'), ('id_metodopago', id_metodopago, 'metodopago')], false
    FROM detallecita t
    UNION ALL
    SELECT 'historialpersona', id_historialpersona, t::VARCHAR,
           MAP {'id_persona': id_persona IS NULL, 'id_detallecita': id_detallecita IS NULL}, NULL,
           [('id_persona', id_persona, 'persona'), ('id_detallecita', id_detallecita, 'detallecita')],
           false
    FROM historialpersona t
    UNION ALL
    SELECT 'receta', id_receta, t::VARCHAR,
           MAP {'id_detallecita': id_detallecita IS NULL, 'id_medicamento': id_medicamento IS NULL,
                'cantidad': cantidad IS NULL, 'dosis': dosis IS NULL},
           MAP {'dosis': length(dosis) > 255},
           [('id_detallecita', id_detallecita, 'detallecita'),
            ('id_medicamento', id_medicamento, 'medicamento')], false
    FROM receta t
    UNION ALL
    SELECT 'almacen', id_almacen, t::VARCHAR,
           MAP {'id_medicamento': id_medicamento IS NULL, 'id_unidad': id_unidad IS NULL,
                'stock': stock IS NULL}, NULL,
           [('id_medicamento', id_medicamento, 'medicamento'), ('id_unidad', id_unidad, 'unidad')], false
    FROM almacen t
    UNION ALL
    SELECT 'equipamiento', id_equipamiento, t::VARCHAR,
           MAP {'id_unidad': id_unidad IS NULL, 'nombre': nombre IS NULL},
           MAP {'nombre': length(nombre) > 100}, [('id_unidad', id_unidad, 'unidad')], false
    FROM equipamiento t
    UNION ALL
    SELECT 'inventarioequipamiento', id_inventarioequipamiento, t::VARCHAR,
           MAP {'id_equipamiento': id_equipamiento IS NULL, 'cantidad': cantidad IS NULL}, NULL,
           [('id_equipamiento', id_equipamiento, 'equipamiento')], false
    FROM inventarioequipamiento t
    UNION ALL
    SELECT 'habitacion', id_habitacion, t::VARCHAR,
           MAP {'numero': numero IS NULL, 'disponible': disponible IS NULL},
           MAP {'numero': length(numero) > 10}, NULL, false
    FROM habitacion t
    UNION ALL
    SELECT 'hospitalizacion', id_hospitalizacion, t::VARCHAR,
           MAP {'id_paciente': id_paciente IS NULL, 'id_habitacion': id_habitacion IS NULL,
                'id_medico': id_medico IS NULL, 'fechaingreso': fechaingreso IS NULL}, NULL,
           [('id_paciente', id_paciente, 'persona'), ('id_habitacion', id_habitacion, 'habitacion'),
            ('id_medico', id_medico, 'personalmedico')], fechaalta < fechaingreso
    FROM hospitalizacion t
    UNION ALL
    SELECT 'resultadoexamen', id_resultadoexamen, t::VARCHAR,
           MAP {'id_persona': id_persona IS NULL, 'id_tipoexamen': id_tipoexamen IS NULL,
                'resultado': resultado IS NULL}, NULL,
           [('id_persona', id_persona, 'persona'), ('id_tipoexamen', id_tipoexamen, 'tipoexamen')], false
    FROM resultadoexamen t
),
pointers AS (
    SELECT DISTINCT table_name, row_key, content, link.col, link.id, link.parent
    FROM (SELECT table_name, row_key, content, unnest(links) AS link FROM cells)
    WHERE link.id IS NOT NULL
),
dangling AS (FROM pointers p ANTI JOIN cells c ON c.table_name = p.parent AND c.row_key = p.id),
unique_values(table_name, rule, row_key, shared_value) AS (
    SELECT 'persona', 'ci', id_persona, ci FROM persona WHERE ci IS NOT NULL
    UNION ALL
    SELECT 'medicamento', 'atc', id_medicamento, atc FROM medicamento WHERE atc IS NOT NULL
)
