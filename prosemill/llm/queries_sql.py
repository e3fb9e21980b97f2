"""DuckDB reference SQL that tests use to check the results of some of :mod:`.queries`."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.size + b.size - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(
               string_split(body, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, word || ' ' || lead(word, 1) OVER onward || ' '
        || lead(word, 2) OVER onward || ' ' || lead(word, 3) OVER onward || ' '
        || lead(word, 4) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (
        SELECT doc_id, unnest(range(start, start + 5)) AS place
        FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           length(array_to_string(regexp_extract_all(body, '[\pL\pM]+'), '')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(list_filter(lines, lambda l: regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣▪]')))
               AS n_bullet_lines,
           len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[ \t\r]*$')))
               AS n_ellipsis_lines,
           len(list_filter(lines, lambda l: regexp_matches(l, '[.!?。！？।؟]["''”»)]?[ \t\r]*$')))
               AS n_sentence_lines
    FROM split LEFT JOIN repeats USING (doc_id)
),
ledger AS (
    SELECT *, ((n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_capitals > 50 * n_letters)::BIGINT
        + 16 * (100 * n_letters < 50 * word_chars)::BIGINT
        + 32 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
        + 64 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::BIGINT
        + 128 * (100 * n_bullet_lines > 90 * n_lines)::BIGINT
        + 256 * (100 * n_ellipsis_lines > 30 * n_lines)::BIGINT
        + 512 * (100 * n_sentence_lines < 12 * n_lines)::BIGINT) AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failure_bits % 4 > 0 AS base_failed,
       failure_bits % 32 = 0 AND bit_count(failure_bits) <= 1 AS kept,
       failure_bits, 2 AS policy_version
FROM ledger
"""
