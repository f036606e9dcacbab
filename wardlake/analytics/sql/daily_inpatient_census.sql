WITH stays AS (FROM hospitalizacion WHERE fechaingreso IS NOT NULL AND (fechaalta < fechaingreso) IS NOT TRUE),
days AS (
    SELECT unnest(generate_series(min(fechaingreso), DATE '2025-07-01', INTERVAL 1 DAY))::DATE AS day
    FROM stays
)
SELECT day, count(*) FILTER (fechaingreso = day) AS admissions,
       count(*) FILTER (fechaalta = day) AS discharges,
       count(id_hospitalizacion) FILTER (fechaalta IS DISTINCT FROM day) AS inpatients,
       count(DISTINCT id_habitacion) FILTER (fechaalta IS DISTINCT FROM day) AS rooms_in_use
FROM days LEFT JOIN stays ON day BETWEEN fechaingreso AND coalesce(fechaalta, DATE '2025-07-01')
GROUP BY day
