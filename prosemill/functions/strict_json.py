"""Strict parsing of the top-level members of a JSON response.

Spark's JSON parser ignores text after the first value and returns the same string for ``"true"``
and ``true``. Service responses require detecting both cases, so every string literal is prefixed
with a one-character tag before parsing, and the response is wrapped in an array whose second
element is an untagged end marker. A response cannot forge that marker, and trailing text prevents
it from being parsed in that position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    substr,
    try_element_at,
    when,
)

from prosemill.functions.binding import let

_STRING_TAG = "s"
_END_MARKER = "end"
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_with_end_marker(text: Column) -> Column:
    """Parse into an array of the tagged value's JSON text and, for valid input, the end marker."""
    tagged = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1')
    wrapped = concat(lit("["), tagged, lit(f',"{_END_MARKER}"]'))
    return from_json(wrapped, "array<string>", _STRICT_OPTIONS)


def _has_end_marker(values: Column) -> Column:
    return get(values, 1).eqNullSafe(_END_MARKER)


def is_json(text: Column) -> Column:
    """Return whether the whole text is exactly one valid JSON value; false for null."""
    return _has_end_marker(_parse_with_end_marker(text))


def parse_json_object(text: Column) -> Column:
    """Parse text for the accessors below; return null unless it is exactly one valid JSON object."""
    value = let(
        _parse_with_end_marker(text),
        lambda values: when(_has_end_marker(values), values[0]),
    )
    return map_entries(from_json(value, "map<string,string>"))


def _filter_entries_by_key(members: Column, key: str) -> Column:
    return F.filter(members, lambda entry: entry["key"] == _STRING_TAG + key)


def _get_raw_member(members: Column, key: str) -> Column:
    """Return the member's tagged string or raw JSON text, using the last of any duplicate keys."""
    return try_element_at(_filter_entries_by_key(members, key), lit(-1))["value"]


def has_member(members: Column, key: str) -> Column:
    """Return whether the object contains the key, even if its value is a JSON null."""
    return array_size(_filter_entries_by_key(members, key)) > 0


def get_string_member(members: Column, key: str) -> Column:
    """Return the member if it is a JSON string, otherwise null."""
    return let(
        _get_raw_member(members, key),
        lambda token: when(
            token.startswith(_STRING_TAG), substr(token, lit(len(_STRING_TAG) + 1))
        ),
    )


def get_boolean_member(members: Column, key: str) -> Column:
    """Return the member if it is a JSON boolean, otherwise null."""
    return let(
        _get_raw_member(members, key),
        lambda token: when(token.isin("true", "false"), token == "true"),
    )


def get_integer_member(members: Column, key: str) -> Column:
    """Return the member if it is a JSON integer that fits in a bigint, otherwise null."""
    return _get_raw_member(members, key).try_cast("bigint")
