WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), vocabulary AS (
    SELECT lang, term, count(*) + 5 AS smoothed,
           1 + 1000000000 * smoothed // sum(smoothed) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS used,
           1 + 1000000000 * (used + 5) // sum(used + 5) OVER (PARTITION BY lang, source) AS p
    FROM sources
    JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL)
        USING (lang, source, term)
), gaps AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources
    JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN gaps USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
