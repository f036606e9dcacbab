WITH RECURSIVE
-- include plans/rejected_rows
, spellings(written, meant) AS (
    VALUES ('completada', 'Completada'), ('atendida', 'Completada'), ('ausente', 'Ausente'),
           ('anulada', 'Anulada'), ('programada', 'Programada')
)
SELECT id_cita, estado AS was, meant AS estado
FROM cita
JOIN spellings ON written = lower(trim(estado, ' '))
ANTI JOIN rejected ON name = 'cita' AND key = id_cita
WHERE estado <> meant
