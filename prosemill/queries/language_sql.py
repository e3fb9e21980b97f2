"""DuckDB SQL equivalents of the queries in :mod:`prosemill.queries.language`."""

from prosemill.queries.common_sql import (
    IS_PDF_LOWER_CASE,
    is_strict_json_sql,
    json_field_sql,
    strip_sql,
    extract_words_sql,
)
from prosemill.queries.files_sql import PDF_TEXT


def _verdicts_sql(source_sql: str, reply_col: str) -> str:
    """Build SQL that adds the ``basis`` and ``is_relevant`` columns parsed from ``reply_col``."""
    return f"""
    SELECT * EXCLUDE (answer), CASE basis
        WHEN 'fallback' THEN contains(lower({reply_col}), 'true')
        WHEN 'json' THEN answer::VARCHAR = 'true'
        WHEN 'not_boolean' THEN NULL
        ELSE false END AS is_relevant
    FROM (
        SELECT *, CASE
            WHEN {reply_col} IS NULL THEN 'failed'
            WHEN NOT {is_strict_json_sql(reply_col)} THEN 'fallback'
            WHEN answer IS NULL THEN 'no_answer'
            WHEN json_type(answer) = 'BOOLEAN' THEN 'json'
            ELSE 'not_boolean' END AS basis
        FROM (SELECT *, {json_field_sql(reply_col, "answer")} AS answer FROM ({source_sql})))
    """


def stop_word_scores_sql(source_sql: str, max_chars: str = "15000") -> str:
    """Build SQL that adds the stop-word counts and verdict for each row's ``ocr_text``."""
    return f"""
    SELECT *, target_words > 0 AND 20 * target_words >= word_count
              AND 5 * english_words <= target_words AS accepted
    FROM (
        SELECT *, len(words) AS word_count,
            len(list_filter(words, lambda word: word IN (
                'yang', 'dan', 'di', 'dengan', 'untuk', 'dari', 'ini', 'pada', 'dalam', 'adalah'
            ))) AS target_words,
            len(list_filter(words, lambda word: word IN (
                'the', 'of', 'and', 'to', 'is', 'that', 'it', 'for', 'with', 'be'
            ))) AS english_words
        FROM (
            SELECT *, {extract_words_sql(f"left(coalesce(ocr_text, ''), {max_chars})")} AS words FROM ({source_sql})))
    """


JUDGED_REPLIES = _verdicts_sql("SELECT DISTINCT * FROM model_replies", "reply")

VERDICTS = f"SELECT reply_id, pdf_path, basis, is_relevant FROM ({JUDGED_REPLIES})"

_PAYLOADS = f"""
SELECT reply_id, is_relevant AS whole, CASE
    WHEN regexp_matches(reply, '(?s)<output>.*</output>')
    THEN {strip_sql("regexp_extract(reply, '(?s)<output>(.*?)</output>', 1)")}
    ELSE reply END AS payload
FROM ({JUDGED_REPLIES})
"""

UNWRAPPED_VERDICTS = f"""
SELECT reply_id, payload, is_relevant, is_relevant IS DISTINCT FROM whole AS differs
FROM ({_verdicts_sql(_PAYLOADS, "payload")})
"""

_ELIGIBLE_WITH_LATEST_REPLY = f"""
FROM (
    SELECT path AS pdf_path, page_count, ocr_text FROM ({PDF_TEXT})
    WHERE {IS_PDF_LOWER_CASE} AND page_count BETWEEN 3 AND 499)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY pdf_path) AS attempts FROM ({JUDGED_REPLIES})
    QUALIFY row_number() OVER (PARTITION BY pdf_path ORDER BY replied_at DESC, reply_id DESC) = 1)
USING (pdf_path)
"""

FILTER_MANIFEST = f"""
SELECT pdf_path, page_count, if(basis IS NULL, false, is_relevant) AS is_relevant, ocr_text
{_ELIGIBLE_WITH_LATEST_REPLY}
"""

UNRESOLVED_FILES = f"""
SELECT pdf_path, page_count, coalesce(attempts, 0) AS attempts,
       coalesce(basis, 'never_asked') AS reason
{_ELIGIBLE_WITH_LATEST_REPLY} WHERE basis IS DISTINCT FROM 'json'
"""

STOP_WORD_VERDICTS = f"""
SELECT row_id, word_count, target_words, english_words, accepted
FROM ({stop_word_scores_sql("FROM filter_manifest")})
"""

_MANIFEST_BY_EXCERPT_LENGTH = (
    "SELECT *, unnest([10000, 15000]) AS excerpt_chars FROM filter_manifest"
)

STOP_WORD_AGREEMENT = f"""
SELECT excerpt_chars,
       count(*) FILTER (accepted AND is_relevant) AS both_accept,
       count(*) FILTER (accepted AND NOT is_relevant) AS only_offline,
       count(*) FILTER (NOT accepted AND is_relevant) AS only_model,
       count(*) FILTER (NOT accepted AND NOT is_relevant) AS both_reject,
       avg((accepted = is_relevant)::INT) AS agreement
FROM (VALUES (10000), (15000)) AS lengths(excerpt_chars)
LEFT JOIN ({stop_word_scores_sql(_MANIFEST_BY_EXCERPT_LENGTH, "excerpt_chars")}) USING (excerpt_chars)
GROUP BY excerpt_chars
"""
