WITH RECURSIVE links AS (FROM personacontacto SEMI JOIN persona USING (id_persona)),
labels(id_persona, group_id) USING KEY (id_persona) AS (
    SELECT id_persona, id_persona FROM persona
    UNION ALL
    SELECT b.id_persona, min(changed.group_id)
    FROM labels changed
    JOIN links a USING (id_persona)
    JOIN links b USING (id_contacto)
    JOIN recurring.labels known ON known.id_persona = b.id_persona
    WHERE changed.group_id < known.group_id
    GROUP BY b.id_persona
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
