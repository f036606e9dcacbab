WITH
-- include sources/logical_tables
, cards AS (
    SELECT id_personalmedico, id_especialidad,
        EXISTS (FROM contratacion WHERE id_personalmedico = d.id_personalmedico
                AND (fechafin < DATE '2025-07-01') IS NOT TRUE) AS employed,
        (SELECT count(*) FROM cita WHERE id_medico = id_personalmedico) AS appointments,
        (SELECT count(*) FROM cita WHERE id_medico = id_personalmedico AND estado = 'Completada')
            AS completed,
        (SELECT count(DISTINCT id_persona) FROM cita WHERE id_medico = id_personalmedico) AS patients,
        (SELECT coalesce(sum(pago), 0)::DECIMAL(20, 2) FROM cita JOIN detallecita USING (id_cita)
         WHERE id_medico = id_personalmedico) AS revenue,
        (SELECT count(*) FROM hospitalizacion WHERE id_medico = id_personalmedico) AS stays
    FROM personalmedico d
)
SELECT *, rank() OVER (PARTITION BY id_especialidad ORDER BY revenue DESC) AS revenue_rank FROM cards
