"""What some of the queries return for documents with distinct ids, as DuckDB SQL. The tests compare the two."""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER ahead || ' ' || lead(word, 2) OVER ahead AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
), repeated_phrases AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated_phrases) GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
           regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g') AS plain
    FROM (SELECT doc_id, source, host_documents, unnest(string_split(text, chr(10))) AS line FROM texts)
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS holders,
           holders > 100 OR (holders >= 5 AND holders > 0.02 * host_documents) AS is_removed
    FROM lines WHERE len(words) > 0
), line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (is_removed) AS n_removed_lines,
           sum(len(words)) FILTER (is_removed) AS lost
    FROM judged_lines GROUP BY doc_id
), signals AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, coalesce(n_removed_lines, 0) AS n_removed_lines,
           coalesce(lost, 0)::BIGINT AS n_removed_words,
           coalesce(n_words - lost < 20 OR n_words - lost < 0.3 * n_words, false) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_counts USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, NOT base_failed AND NOT depleted AS kept,
       n_removed_lines, n_removed_words, depleted
FROM signals
"""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM digests WINDOW same_text AS (PARTITION BY text_sha256)
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same_key >= 3
              AND doc_id < max(doc_id) OVER same_key AS is_dropped
    FROM keyed WINDOW same_key AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
