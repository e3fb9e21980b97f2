"""File name and path helpers.

Paths are treated as literal strings; only the two ``normalize_*`` functions percent-decode them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    substring_index,
    url_decode,
    when,
)

# The numeric suffix that collation appends to the stem of a renamed file.
_COPY_SUFFIX = r"_([1-9][0-9]*+)\z"


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def directory_prefix(path: Column) -> Column:
    """Return the path up to and including the last slash, or an empty string if it has none."""
    return left(path, length(path) - length(file_name(path)))


def extension(name: Column) -> Column:
    """Return the last extension with its dot, or an empty string. Leading dots are ignored."""
    dot = lit(".")
    has_extension = ltrim(name, dot).contains(dot)
    return when(has_extension, concat(dot, substring_index(name, ".", -1))).otherwise(
        ""
    )


def stem(name: Column) -> Column:
    """Return the file name without its :func:`extension`."""
    return left(name, length(name) - length(extension(name)))


def is_pdf(path: Column, any_case: bool = True) -> Column:
    """Return whether the path ends in ``.pdf``.

    Collation and splitting match case-insensitively; filtering and sampling require lowercase.
    """
    if any_case:
        return substring(path, -4, 4).rlike(r"(?i)\.pdf")
    return path.endswith(".pdf")


def copy_number(name_stem: Column) -> Column:
    """Extract ``k`` from a stem ending in ``_k``. Null if it is absent or overflows bigint."""
    # A failed cast throws inside Spark, which is far too slow for the common case of no suffix.
    digits = regexp_extract(name_stem, _COPY_SUFFIX, 1)
    return when(name_stem.rlike(_COPY_SUFFIX), digits.try_cast("bigint"))


def strip_copy_number(name_stem: Column) -> Column:
    """Remove the last ``_k`` suffix from a stem."""
    return regexp_replace(name_stem, _COPY_SUFFIX, "")


def canonical_file_name(name: Column) -> Column:
    """Remove every ``_<digits>`` group, so a file and its direct or nested copies share a key."""
    return regexp_replace(name, "_[0-9]++", "")


def rebase_path(path: Column, folder: str) -> Column:
    """Replace the path's directory with ``folder``, keeping the file name."""
    return concat(lit(folder.rstrip("/") + "/"), file_name(path))


def strip_file_scheme(path: Column) -> Column:
    """Remove one leading ``file:`` scheme from the path."""
    return regexp_replace(path, r"\Afile:", "")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once as UTF-8, leaving ``+`` and malformed escapes unchanged."""
    # url_decode expects form encoding, so escape plus signs and invalid percent signs first.
    escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    escaped = replace(escaped, lit("+"), lit("%2B"))
    # Java emits one U+FFFD for an encoded surrogate, whereas Unicode specifies one per byte.
    escaped = regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    return url_decode(escaped)


def normalize_manifest_path(path: Column) -> Column:
    """Convert a manifest path to a local path by stripping ``file:`` and percent-decoding."""
    return percent_decode(strip_file_scheme(path))


def normalize_upload_path(path: Column) -> Column:
    """Apply :func:`normalize_manifest_path` to ``file:`` paths; assume others are already local."""
    return when(path.startswith("file:"), normalize_manifest_path(path)).otherwise(path)
