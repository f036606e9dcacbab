WITH RECURSIVE
-- include analytics/clashing_stays
, reached(id_persona, hops) USING KEY (id_persona) AS (
    SELECT DISTINCT id_persona, 0 FROM resultadoexamen
    WHERE id_persona IS NOT NULL
      AND contains(translate(resultado, 'GERMNSIT', 'germnsit'), 'germen resistente')
    UNION ALL
    SELECT DISTINCT roommate, hops + 1 FROM reached JOIN clashes ON id_paciente = id_persona
    WHERE roommate NOT IN (SELECT id_persona FROM recurring.reached)
)
SELECT * FROM reached
