WITH
-- include sources/logical_tables
,
-- include analytics/shift_times
, marked AS (
    SELECT id_cita, id_medico, fechahora,
        CASE WHEN starts = ends THEN false
             WHEN starts < ends THEN fechahora::TIME < starts OR fechahora::TIME >= ends
             ELSE fechahora::TIME < starts AND fechahora::TIME >= ends END AS outside_shift,
        NOT EXISTS (
            FROM contratacion k
            WHERE k.id_personalmedico = id_medico
              AND fechahora::DATE BETWEEN fechainicio AND coalesce(fechafin, fechahora::DATE)
        ) AS outside_contract
    FROM cita JOIN personalmedico ON id_personalmedico = id_medico LEFT JOIN shifts USING (id_turno)
    WHERE fechahora IS NOT NULL
)
SELECT * FROM marked WHERE outside_shift OR outside_contract
