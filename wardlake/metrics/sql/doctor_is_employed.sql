WITH
-- include sources/logical_tables
SELECT id_personalmedico,
       id_personalmedico IN (
           SELECT id_personalmedico FROM contratacion WHERE (fechafin < DATE '2025-07-01') IS NOT TRUE
       ) AS contratado
FROM personalmedico
