-- strip_accents and the bytewise levenshtein state the rule exactly for names in Latin script.
WITH folded AS (
    SELECT id_persona,
           trim(lower(strip_accents(nombre)), ' ') AS given,
           trim(lower(strip_accents(apellidopaterno)), ' ') AS paternal,
           trim(lower(strip_accents(coalesce(apellidomaterno, ''))), ' ') AS maternal,
           nullif(ltrim(regexp_replace(ci, '[^0-9]', '', 'g'), '0'), '') AS digits
    FROM persona
    WHERE given <> '' AND paternal <> ''
)
SELECT a.id_persona, min(b.id_persona) AS first_match, count(*) AS earlier_matches
FROM folded a JOIN folded b USING (paternal, maternal)
WHERE b.id_persona < a.id_persona
  AND levenshtein(a.given, b.given) <= 1
  AND (a.digits <> b.digits) IS NOT TRUE
GROUP BY ALL
