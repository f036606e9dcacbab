shifts AS (
    SELECT id_turno, try_cast(trim(horainicio) AS TIME) AS starts,
           try_cast(trim(horafin) AS TIME) AS ends
    FROM turno
    WHERE regexp_full_match(horainicio, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
      AND regexp_full_match(horafin, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
)
