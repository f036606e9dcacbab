WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5
), walked AS (
    SELECT *, filter_order[step] AS letter,
           length(regexp_extract(filter_order, '^[^_' || failed || ']*')) + 1 AS removed_at
    FROM judged, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (removed_at > step) AS kept,
       count(*) FILTER (removed_at = step) AS removed,
       count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
       count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM walked
GROUP BY part, filter_order, step, letter
