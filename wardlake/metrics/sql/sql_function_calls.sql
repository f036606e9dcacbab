WITH
-- include sources/logical_tables
, people AS (SELECT DISTINCT id_persona AS x FROM solicitud),
doctors AS (SELECT DISTINCT id_medico AS x FROM solicitud),
payments AS (SELECT id_persona, pago FROM cita JOIN detallecita USING (id_cita)),
calls(function_name, argument, result) AS (
    SELECT unnest(['TotalPagadoPersona', 'TotalPagadoPaciente']), x,
           (SELECT sum(pago)::DOUBLE FROM payments WHERE id_persona = x)
    FROM people
    UNION ALL
    SELECT 'PromedioPagoPaciente', x,
           (SELECT sum(pago)::DOUBLE / count(pago) FROM payments WHERE id_persona = x)
    FROM people
    UNION ALL
    SELECT 'EstaHospitalizado', x,
           (SELECT max(1) FROM hospitalizacion WHERE id_paciente = x AND fechaalta IS NULL)
    FROM people
    UNION ALL
    SELECT 'EstaContratado', x,
           (SELECT max(1) FROM contratacion
            WHERE id_personalmedico = x AND (fechafin < DATE '2025-07-01') IS NOT TRUE)
    FROM doctors
    UNION ALL
    SELECT 'CitasCompletadasMedico', x,
           (SELECT count(*) FROM cita WHERE id_medico = x AND estado = 'Completada')
    FROM doctors
    UNION ALL
    SELECT 'NumeroRecetasCita', x,
           (SELECT count(DISTINCT id_receta) FROM receta JOIN detallecita USING (id_detallecita)
            WHERE id_cita = x)
    FROM (SELECT DISTINCT id_cita AS x FROM solicitud)
    UNION ALL
    SELECT 'CantidadMedicamentosUnidad', x, (SELECT sum(stock) FROM almacen WHERE id_unidad = x)
    FROM (SELECT DISTINCT id_unidad AS x FROM inventario)
    UNION ALL
    SELECT 'StockTotalPorMedicamento', x, (SELECT sum(stock) FROM almacen WHERE id_medicamento = x)
    FROM (SELECT DISTINCT id_medicamento AS x FROM receta)
)
SELECT function_name, argument, coalesce(result, 0) AS result FROM calls
