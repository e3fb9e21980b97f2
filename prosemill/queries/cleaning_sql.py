"""DuckDB reference SQL for :mod:`prosemill.queries.cleaning`.

DuckDB's regex engine guarantees linear-time matching, so the rules use their simplest patterns. It
does not support lookahead, so terminators that must be preserved are captured and reinserted.
"""

from prosemill.queries.common_sql import WHITESPACE_PATTERN, extract_words_sql

# Each rule is a list of (pattern, replacement) pairs.
MARKDOWN_RULES = (
    [(r"(?s)^---.*?---", "")],
    [(rf"^#{WHITESPACE_PATTERN}*(.*?\n)", r"\1")],
    [(rf"(?m)^####{WHITESPACE_PATTERN}*(.*?\n)", r"\1")],
    [(rf"(?m)^##{WHITESPACE_PATTERN}*(.*?\n)", r"\1")],
    [(r"\*\*.*?\*\*", "")],
    [(r"\$.*?\$", "")],
    [(r"\[.*?\]", "")],
    [(r"\(.*?\)", "")],
    [(r"Gambar \p{Nd}+\..*", "")],
    [(r"\|.*\|(\n\|[-:| ]+\|)?(\n\|.*\|)*", "")],
    [(r"(?s)Keywords:.*?(\n\n)", r"\1")],
    [(f"{WHITESPACE_PATTERN}+", " "), ("^ | $", "")],
)
_MMD_RULES = (
    [(r"(?si)\\title\{(.*?)\}", r"\1")],
    [(r"(?s)\\author\{.*?\}", "")],
    [(r"(?s)\\begin\{abstract\}(.*?)\\end\{abstract\}", r"ABSTRAK: \1")],
    [(rf"(?si)Keywords:{WHITESPACE_PATTERN}*.*?(\n\n|$)", r"\1")],
    [(rf"(?si)Kata kunci:{WHITESPACE_PATTERN}*.*?(\n\n|$)", r"\1")],
    [(r"(?s)\\footnotetext\{.*?\}", "")],
    [(r"\\[a-zA-Z]+(\{[^}\n]*\})*", "")],
    [(r"\*+", "")],
    [(f"#+{WHITESPACE_PATTERN}", "")],
    [("(?s)```.*?```", "")],
    [
        (rf"{WHITESPACE_PATTERN}*\n{WHITESPACE_PATTERN}*", " "),
        (f"^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$", ""),
    ],
)
_BRACE_GROUP_PATTERN = r"\{[^{}]*\}"
_BRACE_RULE = [(_BRACE_GROUP_PATTERN, "")]


def apply_rules_sql(text: str, *rules: list[tuple[str, str]]) -> str:
    """Return SQL that applies the rules to ``text`` in order."""
    for pattern, replacement in (step for rule in rules for step in rule):
        text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    return text


def clean_markdown_sql(text: str) -> str:
    """Return SQL that applies all Markdown rules to ``text``."""
    return apply_rules_sql(text, *MARKDOWN_RULES)


def _steps(from_clause: str, body: str, *rules: list[tuple[str, str]]) -> str:
    """Return SQL for one row per document and rule, with the text ``before`` and ``after`` it."""
    ctes = [f"step_0 AS (SELECT pdf_id, {body} AS after {from_clause})"] + [
        f"""step_{number} AS MATERIALIZED (
            SELECT pdf_id, {number} AS rule_number, earlier.after AS before,
                   {apply_rules_sql("earlier.after", rule)} AS after
            FROM step_{number - 1} AS earlier)"""
        for number, rule in enumerate(rules, start=1)
    ]
    union_sql = " UNION ALL ".join(
        f"FROM step_{number}" for number in range(1, len(rules) + 1)
    )
    return f"WITH {', '.join(ctes)} {union_sql}"


def _rule_impact_sql(steps_sql: str) -> str:
    return f"""
    SELECT rule_number::INT AS rule_number, count(*) FILTER (before <> after) AS documents_changed,
           coalesce(sum(length(before)), 0)::BIGINT AS chars_before,
           coalesce(sum(length(after)), 0)::BIGINT AS chars_after
    FROM range(1, 13) AS rules(rule_number) LEFT JOIN ({steps_sql}) USING (rule_number) GROUP BY ALL
    """


def _text_files_sql(from_clause: str, text: str) -> str:
    return f"""
    SELECT pdf_id, pdf_id || '.txt' AS output_name, clean_text, strlen(clean_text) AS output_bytes
    FROM (SELECT pdf_id, {text} AS clean_text {from_clause})
    """


MARKDOWN_DOWNLOADS = "FROM markdown_files WHERE http_status = 200 AND body IS NOT NULL"
_MMD_DOWNLOADS = "FROM mmd_files WHERE body IS NOT NULL"
_NORMALIZED_BODY = apply_rules_sql("body", [(r"\r\n?", "\n")])
_MARKDOWN_STEPS = _steps(MARKDOWN_DOWNLOADS, "body", *MARKDOWN_RULES)

CLEAN_MARKDOWN = (
    f"SELECT pdf_id, {clean_markdown_sql('body')} AS clean_text FROM markdown_files"
)
CLEAN_MMD = f"SELECT pdf_id, {apply_rules_sql('body', *_MMD_RULES)} AS clean_text FROM mmd_files"

SAVED_MARKDOWN = f"""
SELECT pdf_id, pdf_id || '.md' AS output_name, strlen(body) AS byte_count,
       sha256(body) AS content_sha256 {MARKDOWN_DOWNLOADS}
"""

MARKDOWN_TEXT_FILES = _text_files_sql(
    MARKDOWN_DOWNLOADS, clean_markdown_sql(_NORMALIZED_BODY)
)
MMD_TEXT_FILES = _text_files_sql(
    _MMD_DOWNLOADS, apply_rules_sql(_NORMALIZED_BODY, *_MMD_RULES)
)

MARKDOWN_RULE_IMPACT = _rule_impact_sql(_MARKDOWN_STEPS)
MMD_RULE_IMPACT = _rule_impact_sql(
    _steps(_MMD_DOWNLOADS, _NORMALIZED_BODY, *_MMD_RULES, _BRACE_RULE)
)

TEXTS_WITHOUT_INNER_BRACES = f"""
SELECT pdf_id, {apply_rules_sql("clean_text", _BRACE_RULE)} AS final_text,
       len(regexp_extract_all(clean_text, '{_BRACE_GROUP_PATTERN}')) AS groups_removed
FROM ({MMD_TEXT_FILES})
"""

TEXTS_WITHOUT_BRACES = f"""
WITH RECURSIVE peeled AS (
    SELECT pdf_id, clean_text AS final_text, 0 AS passes FROM ({MMD_TEXT_FILES})
    UNION ALL
    SELECT pdf_id, {apply_rules_sql("final_text", _BRACE_RULE)}, passes + 1
    FROM peeled WHERE regexp_matches(final_text, '{_BRACE_GROUP_PATTERN}'))
SELECT *, len(regexp_extract_all(final_text, '[{{}}]')) AS braces_left
FROM peeled WHERE NOT regexp_matches(final_text, '{_BRACE_GROUP_PATTERN}')
"""

OVERCLEANED_DOCUMENTS = f"""
SELECT pdf_id, max(length(before)) FILTER (rule_number = 1) AS raw_chars,
       max(length(after)) FILTER (rule_number = 12) AS clean_chars,
       first(rule_number ORDER BY length(after) - length(before), rule_number) AS worst_rule,
       max(length(before) - length(after)) AS worst_rule_chars
FROM ({_MARKDOWN_STEPS}) GROUP BY pdf_id HAVING 2 * clean_chars < raw_chars
"""

LEFTOVER_MARKUP = rf"""
WITH texts AS (
    SELECT 'markdown' AS cleaner, clean_text AS text FROM ({MARKDOWN_TEXT_FILES})
    UNION ALL SELECT 'mmd', final_text FROM ({TEXTS_WITHOUT_INNER_BRACES})
    UNION ALL VALUES ('markdown', ''), ('mmd', ''))
SELECT cleaner, mark, count(*) FILTER (contains(text, mark)) AS documents,
       sum(len(string_split(text, mark)) - 1)::BIGINT AS occurrences
FROM (
    SELECT *,
           unnest(['#', '|', '$', '*', '\', '{{', '}}', '<br>', 'Keywords:', 'Kata kunci:']) AS mark
    FROM texts)
GROUP BY ALL
"""

CLEANER_COMPARISON = f"""
SELECT pdf_id, length(clean_text) AS markdown_chars, length(final_text) AS mmd_chars,
       len(list_intersect(markdown_words, mmd_words)) AS shared_words,
       len(markdown_words) - shared_words AS only_markdown,
       len(mmd_words) - shared_words AS only_mmd
FROM (
    SELECT *, list_distinct({extract_words_sql("clean_text")}) AS markdown_words,
           list_distinct({extract_words_sql("final_text")}) AS mmd_words
    FROM ({MARKDOWN_TEXT_FILES}) JOIN ({TEXTS_WITHOUT_INNER_BRACES}) USING (pdf_id))
"""
