WITH
-- include sources/logical_tables
, paid AS (
    SELECT *, unnest(generate_series(
        date_trunc('month', fechainicio), least(fechafin, DATE '2025-07-01'), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM contratacion JOIN personalmedico USING (id_personalmedico)
    WHERE (fechafin < fechainicio) IS NOT TRUE
)
SELECT month, id_especialidad, count(*) AS contracts, count(DISTINCT id_personalmedico) AS doctors,
       coalesce(sum(salario), 0)::DECIMAL(20, 2) AS payroll
FROM paid
GROUP BY ALL
