"""DuckDB SQL for the prose extraction queries and the final corpus."""

from prosemill.queries.cleaning_sql import (
    MARKDOWN_DOWNLOADS,
    MARKDOWN_RULES,
    apply_rules_sql,
)
from prosemill.queries.common_sql import HAS_MARKDOWN, WHITESPACE_PATTERN, strip_sql
from prosemill.queries.files_sql import decoded_documents_sql
from prosemill.queries.language_sql import stop_word_scores_sql
from prosemill.queries.manifests_sql import CLEAN_PATH

_NEWLINE_RULE = [(r"\r\n?", "\n")]
_LINE_PADDING_PATTERN = r"[\t\x0b-\r\x1c-\x20\x85\p{Z}]*"


def _split_paragraphs_sql(text: str) -> str:
    normalized = apply_rules_sql(
        text, _NEWLINE_RULE, [(f"(?m)^{_LINE_PADDING_PATTERN}$", "")]
    )
    return rf"regexp_extract_all({normalized}, '.+(\n.+)*')"


def _concat_ws_sql(items: str, separator: str) -> str:
    return f"coalesce(list_aggregate({items}, 'string_agg', '{separator}'), '')"


def _remove_english_sql(source_sql: str) -> str:
    """Build SQL that removes English paragraphs from a query with ``id`` and ``body`` columns."""
    paragraphs_sql = f"""
    SELECT id, unnest(found) AS ocr_text, generate_subscripts(found, 1) AS place
    FROM (SELECT id, {_split_paragraphs_sql("body")} AS found FROM ({source_sql}))
    """
    return f"""
    SELECT id, count(place) AS paragraphs, count(*) FILTER (is_english) AS english_paragraphs,
           coalesce(string_agg(ocr_text, '\n\n' ORDER BY place) FILTER (NOT is_english), '')
               AS kept_markdown
    FROM (SELECT id FROM ({source_sql})) LEFT JOIN (
        SELECT *, english_words >= 2 AND english_words > target_words AS is_english
        FROM ({stop_word_scores_sql(paragraphs_sql, "length(ocr_text)")})) USING (id)
    GROUP BY id
    """


def _continuous_text_sql(text: str) -> str:
    plain_text = apply_rules_sql(
        text,
        [(r"^\x{feff}", ""), *_NEWLINE_RULE],
        MARKDOWN_RULES[0],
        [
            (r"(?s)\$\$.*?\$\$", ""),
            (
                rf"(?m)^{_LINE_PADDING_PATTERN}(#.*|[0-9]+{_LINE_PADDING_PATTERN})$\n?",
                "",
            ),
        ],
        *MARKDOWN_RULES[1:-1],
        [("<br>", " "), (r"[#*_\\{}\p{S}\p{Co}]", " ")],
    )
    prose_paragraphs = rf"list_filter({_split_paragraphs_sql(plain_text)}, lambda own: regexp_matches(own, '\pL *[.?!]'))"
    return apply_rules_sql(_concat_ws_sql(prose_paragraphs, " "), MARKDOWN_RULES[-1])


MARKDOWN_WITHOUT_ENGLISH = f"""
SELECT id AS pdf_id, * EXCLUDE (id)
FROM ({_remove_english_sql(f"SELECT pdf_id AS id, body {MARKDOWN_DOWNLOADS}")})
"""

CONTINUOUS_TEXT = f"SELECT pdf_id, {_continuous_text_sql('body')} AS continuous_text {MARKDOWN_DOWNLOADS}"

TEXT_WITHOUT_HEADERS_FOOTERS = f"""
WITH intact AS MATERIALIZED (
    SELECT path, pages FROM ({decoded_documents_sql("collated_files")}) WHERE list_count(pages) = len(pages)),
lines AS (
    SELECT path, page, place, {strip_sql("raw")} AS line
    FROM (
        SELECT path, page, unnest(split) AS raw, generate_subscripts(split, 1) AS place
        FROM (
            SELECT path, generate_subscripts(pages, 1) AS page,
                   string_split(unnest(pages), chr(10)) AS split
            FROM intact))
    WHERE NOT regexp_full_match(raw, '{WHITESPACE_PATTERN}*')),
numbered AS (
    SELECT *, regexp_full_match(line, '[0-9]+')
        AND place IN (min(place) OVER own, max(place) OVER own) AS is_number
    FROM lines WINDOW own AS (PARTITION BY path, page)),
edged AS (
    SELECT *, NOT is_number AND place IN (min(place) OVER own, max(place) OVER own) AS is_edge
    FROM numbered WINDOW own AS (PARTITION BY path, page, is_number)),
judged AS (
    SELECT *, is_edge AND 2 * count(DISTINCT page) OVER (PARTITION BY path, line, is_edge)
        >= greatest(4, count(DISTINCT page) OVER (PARTITION BY path, is_number)) AS is_running
    FROM edged)
SELECT path, count(*) FILTER (is_number) AS page_numbers,
       count(*) FILTER (is_running) AS running_lines,
       coalesce(string_agg(line, ' ' ORDER BY page, place)
           FILTER (NOT (is_number OR is_running)), '') AS body_text
FROM intact LEFT JOIN judged USING (path) GROUP BY path
"""

FINAL_CORPUS = f"""
WITH wanted AS MATERIALIZED (
    SELECT {CLEAN_PATH} AS id, last(subset_id ORDER BY written_at, row_id) AS subset_id
    FROM filter_manifest WHERE pdf_path IS NOT NULL
    GROUP BY ALL HAVING last(is_relevant ORDER BY written_at, row_id)),
tried AS MATERIALIZED (
    SELECT {CLEAN_PATH} AS id,
           last(md_extraction_result ORDER BY written_at, row_id) FILTER ({HAS_MARKDOWN}) AS body
    FROM text_manifest WHERE pdf_path IS NOT NULL GROUP BY ALL),
texts AS MATERIALIZED (
    SELECT id, english_paragraphs, {_continuous_text_sql("kept_markdown")} AS training_text
    FROM ({_remove_english_sql("FROM tried WHERE body IS NOT NULL")}))
SELECT id AS clean_path, subset_id, CASE
    WHEN tried.id IS NULL THEN 'missing'
    WHEN body IS NULL THEN 'failed'
    ELSE if(training_text = '', 'empty', 'exported') END AS status,
    english_paragraphs, training_text
FROM wanted LEFT JOIN tried USING (id) LEFT JOIN texts USING (id)
"""
