SELECT id_detallecita, id_persona_historial AS id_persona, row_number() OVER history AS entry_number,
       fechahora, motivo, pago, coalesce(sum(pago) OVER history, 0)::DECIMAL(20, 2) AS running_paid,
       cita.id_persona <> id_persona_historial AS misfiled
FROM detallecita LEFT JOIN cita USING (id_cita)
WHERE id_persona_historial IS NOT NULL
WINDOW history AS (PARTITION BY id_persona_historial ORDER BY fechahora NULLS LAST, id_detallecita)
