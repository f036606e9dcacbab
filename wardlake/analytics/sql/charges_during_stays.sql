SELECT id_hospitalizacion, count(DISTINCT id_cita) AS appointments, count(id_detallecita) AS charges,
       coalesce(sum(pago), 0)::DECIMAL(20, 2) AS paid
FROM hospitalizacion
LEFT JOIN cita ON id_persona = id_paciente
              AND fechahora::DATE BETWEEN fechaingreso AND coalesce(fechaalta, DATE '2025-07-01')
LEFT JOIN detallecita USING (id_cita)
GROUP BY ALL
