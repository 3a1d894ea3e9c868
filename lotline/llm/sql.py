"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS_EXPR = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

QUALITY_VERDICTS = rf"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, {_WORDS_EXPR.format("body")} AS words
    FROM documents),
windows AS (
    SELECT doc_id, generate_subscripts(runs, 1) AS place, unnest(runs) AS run
    FROM (
        SELECT doc_id, [array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)] runs
        FROM docs)),
repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) s(shift)
    GROUP BY doc_id),
lines AS (
    SELECT *, len({_WORDS_EXPR.format("line")}) AS words,
        regexp_replace(
            regexp_replace(lower(line), '[[:space:][:punct:]]', '', 'g'), '[0-9]', '0', 'g') essence
    FROM (SELECT doc_id, source, md5(body) AS copy, unnest(split(body, chr(10))) line FROM docs)),
hosts AS (SELECT source, count(DISTINCT body) AS host_documents FROM docs GROUP BY source),
judged_lines AS (
    SELECT *, essence <> '' AND count(DISTINCT copy) OVER (PARTITION BY l.source, essence)
        > greatest(5, least(1000, host_documents * 0.01)) AS removed
    FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source),
line_counts AS (
    SELECT doc_id,
        count(line) FILTER (words > 0) - count(DISTINCT line) FILTER (words > 0) AS n_dup_lines,
        CAST(sum(if(removed, words, 0)) AS BIGINT) AS n_removed_words,
        count(*) FILTER (removed) AS n_removed_lines
    FROM judged_lines GROUP BY doc_id),
measured AS (
    SELECT *, len(words) AS n_words, coalesce(n_repeat_words, 0) AS repeated,
        n_words < 20 OR 100 * repeated > 30 * n_words AS base_failed,
        n_words - n_removed_words < least(n_words / 2, 50) AS depleted
    FROM docs JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id))
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols, n_dup_lines,
    repeated AS n_repeat_words, base_failed, NOT (base_failed OR depleted) AS kept, depleted,
    n_removed_words, n_removed_lines
FROM measured
"""

_LOWERCASE_EXPR = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))
    ]) AS shingle
    FROM (SELECT doc_id, {_WORDS_EXPR.format(_LOWERCASE_EXPR)} AS words FROM documents) WHERE len(words) > 0),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, (SELECT count(*) FROM sets s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(other) AS component_id, (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""
