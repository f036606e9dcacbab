WITH RECURSIVE items AS (
    SELECT DISTINCT id_detallecita AS basket, id_medicamento AS drug
    FROM receta WHERE id_detallecita IS NOT NULL AND id_medicamento IS NOT NULL
),
total AS (SELECT count(DISTINCT basket) AS n FROM items),
-- Each frequent set with every basket that holds it, grown by one higher drug at a time.
sets(basket, drugs) AS (
    SELECT basket, [drug] FROM items
    UNION ALL
    SELECT basket, list_append(drugs, drug) FROM sets JOIN items USING (basket)
    WHERE drug > drugs[-1]
    QUALIFY count(*) OVER (PARTITION BY drugs, drug) >= (SELECT greatest(5, n / 1000) FROM total)
)
SELECT array_to_string(drugs, ',') AS drugs, len(drugs)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT n FROM total) AS support
FROM sets
WHERE len(drugs) > 1
GROUP BY sets.drugs
