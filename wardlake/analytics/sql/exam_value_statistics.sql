WITH results AS (
    SELECT DISTINCT *, try_cast(replace(
        regexp_extract(resultado, '^[^:]*: *(-?\d+([.,]\d+)?)', 1), ',', '.'
    ) AS DOUBLE) AS value
    FROM resultadoexamen
    WHERE id_resultadoexamen IS NOT NULL AND id_tipoexamen IS NOT NULL
)
SELECT id_tipoexamen, count(*) AS results, count(value) AS measured, min(value) AS lowest,
       median(value) AS median, avg(value) AS mean, max(value) AS highest
FROM results
GROUP BY ALL
