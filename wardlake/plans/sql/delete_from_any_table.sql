WITH RECURSIVE
-- include plans/rejected_rows
, stored AS (
    SELECT table_name, row_key FROM input_rows EXCEPT FROM rejected
), links AS (
    FROM pointers SEMI JOIN stored USING (table_name, row_key)
), appointments AS (
    SELECT *, estado = 'Anulada' AS cancelled,
           id_cita IN (SELECT id FROM links WHERE parent = 'cita') AS charged
    FROM cita SEMI JOIN stored ON table_name = 'cita' AND row_key = id_cita
), inactive AS (
    SELECT row_key FROM stored WHERE table_name = 'persona'
    EXCEPT SELECT id FROM links WHERE table_name = 'personalmedico' AND parent = 'persona'
    EXCEPT SELECT id_persona FROM appointments
           WHERE fechahora >= '2024-07-01' AND (charged OR NOT cancelled)
), erased(name, key) AS (
    SELECT 'persona', row_key FROM inactive
    UNION
    SELECT table_name, row_key FROM links JOIN erased ON parent = name AND id = key
)
SELECT 1 AS statement, 'cita' AS table_name, id_cita AS row_key,
       CASE WHEN charged THEN 'refused' ELSE 'deleted' END AS status
FROM appointments WHERE cancelled
UNION ALL
SELECT 2, name, key, CASE name WHEN 'persona' THEN 'deleted' ELSE 'cascaded' END
FROM erased ANTI JOIN appointments ON name = 'cita' AND key = id_cita AND cancelled AND NOT charged
