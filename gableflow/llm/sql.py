"""DuckDB reference SQL that independently validates the parts of the corpus queries expressible in SQL."""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS covered
    FROM (FROM windows WHERE three_words IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1),
         range(3) AS shifts(shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""
