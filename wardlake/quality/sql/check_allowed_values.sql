SELECT 'persona' AS table_name, 'genero' AS rule, id_persona AS row_key, genero
FROM persona
WHERE genero NOT IN ('Masculino', 'Femenino', 'Otro')
