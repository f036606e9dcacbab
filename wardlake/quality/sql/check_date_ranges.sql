WITH
-- include sources/logical_tables
, periods(table_name, rule, row_key, start_date, end_date) AS (
    SELECT 'personacontacto', 'fechafin', id_personacontacto, fechainicio, fechafin FROM personacontacto
    UNION ALL
    SELECT 'contratacion', 'fechafin', id_contratacion, fechainicio, fechafin FROM contratacion
    UNION ALL
    SELECT 'hospitalizacion', 'fechaalta', id_hospitalizacion, fechaingreso, fechaalta FROM hospitalizacion
)
SELECT * FROM periods WHERE end_date < start_date
