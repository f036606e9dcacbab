WITH results AS (
    SELECT *, row_number() OVER () AS result, string_split(resultado, ':') AS pieces
    FROM (SELECT DISTINCT * FROM resultadoexamen)
), colons AS (
    SELECT *, regexp_extract(pieces[i + 1], '^ *(-?\d+(?:[.,]\d+)?) *([^ ;,\n]*)', ['number', 'unit'])
              AS found
    FROM (SELECT *, generate_subscripts(pieces, 1) AS i FROM results)
)
SELECT id_resultadoexamen, id_persona, id_tipoexamen,
       (row_number() OVER (PARTITION BY result ORDER BY i))::INT AS position,
       nullif(trim(regexp_split_to_array(pieces[i], '[;,\n]')[-1], ' '), '') AS name,
       replace(found.number, ',', '.')::DOUBLE AS value,
       nullif(found.unit, '') AS unit
FROM colons
WHERE found.number <> ''
