"""DuckDB SQL fragments shared by the reference queries."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"
IS_PDF_ANY_CASE = r"regexp_matches(path, '\.[pP][dD][fF]$')"
IS_PDF_LOWER_CASE = "ends_with(path, '.pdf')"
HAS_MARKDOWN = "coalesce(NOT starts_with(md_extraction_result, 'Error'), false)"
IS_LATEST_PER_PATH = "row_number() OVER (PARTITION BY pdf_path ORDER BY written_at DESC, row_id DESC) = 1"


def basename_sql(path: str) -> str:
    """Return SQL that extracts the part of ``path`` after the last slash."""
    return f"string_split({path}, '/')[-1]"


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def extract_words_sql(text: str) -> str:
    """Return SQL that tokenizes ``text`` into lowercase sequences of letters."""
    return rf"regexp_extract_all(lower({text}), '\p{{L}}+')"


def is_strict_json_sql(text: str) -> str:
    """Return a JSON validity check that rejects trailing commas and non-finite numbers.

    DuckDB's own ``json_valid`` accepts both.
    """
    with_empty_strings = (
        rf"""regexp_replace({text}, '(?s)"([^"\\]|\\.)*"', '""', 'g')"""
    )
    has_nonstandard_syntax = (
        rf"regexp_matches({with_empty_strings}, '(?i),\s*[\]}}]|nan|inf')"
    )
    return f"coalesce(json_valid({text}) AND NOT {has_nonstandard_syntax}, false)"


def json_field_sql(text: str, key: str) -> str:
    """Return SQL that extracts the last top-level field named ``key`` as JSON, or null if absent."""
    document = f"(CASE WHEN {is_strict_json_sql(text)} THEN {text} ELSE '{{}}' END)"
    position_from_end = f"list_position(list_reverse(json_keys({document})), '{key}')"
    return f"json_extract({document}, '$.*')[-{position_from_end}]"


def json_string_field_sql(text: str, key: str) -> str:
    """Return SQL that extracts a top-level field if it is a string, or null otherwise."""
    value = json_field_sql(text, key)
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN {value} ->> '$' END)"
