WITH doses AS (
    SELECT nombre, dosis, count(DISTINCT id_receta) AS n
    FROM receta JOIN catalogo ON tabla = 'medicamento' AND id = id_medicamento
    GROUP BY ALL
)
SELECT nombre AS medicamento, sum(n)::BIGINT AS vecesrecetado,
       first(dosis ORDER BY dosis IS NULL, n DESC, dosis) AS dosismascomun
FROM doses
GROUP BY nombre
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 10
