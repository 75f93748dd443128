WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS passage
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 3))))) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(passage) OVER (PARTITION BY doc_id, passage) > 1)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS digest, unnest(string_split(body, chr(10))) AS line FROM split)
    WHERE len(line_words) > 0
), judged AS (
    SELECT *, count(DISTINCT digest) OVER (PARTITION BY source, normalised)
              > greatest(4, 0.005 * count(DISTINCT digest) OVER (PARTITION BY source)) AS goes
    FROM lines
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count(*) FILTER (goes) AS lost_lines,
           sum(len(line_words)) FILTER (goes) AS lost_words
    FROM judged GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(lost_words, 0) <= 50 * n_words AS kept,
       coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0)::BIGINT AS n_removed_words
FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
