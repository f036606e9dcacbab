WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts
), phrases AS (
    SELECT doc_id, i, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)
), repeated AS (
    SELECT doc_id, i FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(3) AS t(step) GROUP BY ALL
), split AS (
    SELECT doc_id, string_split(text, chr(10)) AS all_lines,
           '([.!?…]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？؟।])' AS sentence_end
    FROM texts
), lines AS (
    SELECT doc_id, all_lines[i] AS line, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
           has_word AND (
               len(regexp_extract_all(line, '[|»›•·]')) + 1 > greatest(length(line) / 30, 2)
               OR regexp_matches(line, '(?i)^[^\pL\pN]*(home|menu|search|next|previous|back to top'
                   || '|skip to content|read more|log in|sign in|sign up|subscribe|share'
                   || '|contact us|about us)[^\pL\pN]*$')
               OR 15 * length(regexp_replace(line, 'all rights reserved'
                   || '|licensed under|released under the|privacy policy|terms of use'
                   || '|terms of service|cookie policy|uses cookies|use of cookies'
                   || '|enable javascript|lorem ipsum', '', 'gi')) <= 14 * length(line)
               OR 10 * len(regexp_extract_all(line, '[#*$%&|<>]')) > length(line)
               OR contains(line, '!!!') OR contains(line, '???')
               OR NOT regexp_matches(
                   array_to_string(all_lines[i:i + 12], chr(10)), '^(.{40,}\n)*.*' || sentence_end
               )
           ) AS removed
    FROM (SELECT *, generate_subscripts(all_lines, 1) AS i FROM split)
), cleaned AS (
    SELECT doc_id,
           count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(length(line) + 1) FILTER (NOT removed) - 1, 0) AS chars_left,
           bool_or(has_word AND NOT removed) AS word_left
    FROM lines GROUP BY ALL
), counted AS (
    SELECT *, len(words) AS n_words, coalesce(n, 0) AS n_repeat_words,
           coalesce((length(text) - chars_left) / nullif(length(text), 0), 0) AS lost_share
    FROM texts JOIN cleaned USING (doc_id) LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_left AND lost_share <= 0.3 AS kept,
       n_removed_lines::INT AS n_removed_lines, lost_share
FROM counted
