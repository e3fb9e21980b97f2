"""Parse raw CSV text into records and fields.

Spark's CSV reader only accepts files, cannot distinguish missing fields from empty ones, and does
not report truncated files. Validating possibly corrupt manifests requires all three capabilities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    try_element_at,
    when,
)

# A quote is special only at the start of a field, and an unclosed one extends to the end of the
# text. All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = f"({_FIELD}(?:,{_FIELD})*+)"
RECORD_END = r"\r?\n"


def split_records(csv_text: Column) -> Column:
    """Split CSV text into non-empty records, without their LF or CRLF terminators."""
    records = regexp_extract_all(csv_text, lit(rf"{RECORD}(?:{RECORD_END}|\z)"), 1)
    return array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but leaving them otherwise unchanged."""

    def unquote(field: Column) -> Column:
        # The optional CR handles a file truncated in the middle of a CRLF.
        unquoted = regexp_replace(field, rf'\A"({_QUOTED_BODY})(?:"\r\z|")?', "$1")
        is_quoted = field.startswith('"')
        return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(raw_fields, unquote)


def ends_with_line_break(csv_text: Column, records: Column) -> Column:
    """Return whether the text ends with an unquoted LF, given its :func:`split_records` output."""
    inside_quotes = try_element_at(records, lit(-1)).endswith("\n").eqNullSafe(True)
    return csv_text.endswith("\n").eqNullSafe(True) & ~inside_quotes


def ends_with_closing_quote(records: Column) -> Column:
    """Return whether the last record ends with a properly closed quoted field."""
    closed_quote_pattern = rf'\A(?:{_FIELD},)*+"{_QUOTED_BODY}"\r?\z'
    return try_element_at(records, lit(-1)).rlike(closed_quote_pattern).eqNullSafe(True)
