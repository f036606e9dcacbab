WITH
-- include writes/checked_requests
, converted AS (
    SELECT seq, texto AS raw_text, desde, hasta, importe AS raw_money,
        target IN ('especialidad', 'metodopago', 'turno') AS has_name,
        target IN ('personacontacto', 'contratacion') AS has_period,
        target IN ('detallecita', 'contratacion') AS has_money,
        has_period OR target IN ('hospitalizacion', 'cita', 'turno') AS uses_desde,
        has_period OR target = 'turno' AS uses_hasta,
        CASE WHEN has_name AND length(texto) <= 50
                  OR target IN ('resultadoexamen', 'cita', 'detallecita') THEN texto END AS text,
        CASE WHEN has_period OR target = 'hospitalizacion' THEN date_from END AS fecha_desde,
        CASE WHEN has_period THEN date_to END AS fecha_hasta,
        CASE WHEN target = 'cita' THEN moment END AS fechahora,
        CASE WHEN target = 'turno' THEN time_from END AS hora_desde,
        CASE WHEN target = 'turno' THEN time_to END AS hora_hasta,
        CASE WHEN has_money THEN money END AS amount
    FROM requests
)
SELECT seq, text AS texto, fecha_desde, fecha_hasta, fechahora, hora_desde, hora_hasta,
    amount AS importe,
    concat_ws(',',
        CASE WHEN has_name AND length(raw_text) > 50 THEN 'texto' END,
        CASE WHEN uses_desde AND desde IS NOT NULL AND concat(fecha_desde, fechahora, hora_desde) = ''
             THEN 'desde' END,
        CASE WHEN uses_hasta AND hasta IS NOT NULL AND concat(fecha_hasta, hora_hasta) = ''
             THEN 'hasta' END,
        CASE WHEN has_money AND raw_money IS NOT NULL AND amount IS NULL THEN 'importe' END
    ) AS bad_arguments
FROM converted
