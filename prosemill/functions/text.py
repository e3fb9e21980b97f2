"""Unicode-aware text helpers shared by the cleaners, decoders and language checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Unicode whitespace plus the four separators U+001C-U+001F, as characters and as a Java regex
# class. Spark's trim and Java's \s both miss the no-break space, which is common in PDFs.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(f"[^{SPACE}]")


def join_lines(text: Column, tidy: Callable[[Column], Column] = strip) -> Column:
    """Apply ``tidy`` (default: strip) to each line, drop empty lines and join with spaces."""
    return array_join(array_remove(transform(split(text, "\n"), tidy), ""), " ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space and trim both ends."""

    def collapse_line(line: Column) -> Column:
        # Most lines are printable ASCII with single spaces; checking is cheaper than replacing.
        is_normalized = line.rlike(r"\A[ -~]*\z") & ~line.contains("  ")
        return trim(
            when(is_normalized, line).otherwise(regexp_replace(line, f"{SPACE}+", " "))
        )

    return join_lines(text, collapse_line)


def normalize_newlines(text: Column) -> Column:
    """Convert CRLF and lone CR to LF, as reading a file in text mode does."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return when(text.contains("\r"), normalized).otherwise(text)


def words(text: Column) -> Column:
    """Lowercase the text and extract its maximal runs of letters, in order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def char_count(text: Column) -> Column:
    """Return the number of code points as a bigint."""
    return length(text).cast("bigint")


def count_occurrences(text: Column, literal: str) -> Column:
    """Count the non-overlapping occurrences of ``literal`` in the text."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(literal)))
    return (removed_bytes / len(literal.encode())).cast("bigint")
