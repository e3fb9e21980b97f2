"""Native expressions that several operators share."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from prosemill.functions.binding import let

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """The text with U+FFFD for whatever is not UTF-8; empty for null."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column) -> Column:
    """The text's words, in order."""
    return regexp_extract_all(text, lit(WORD), 0)


def array_length(items: Column) -> Column:
    """The length of an array, as a bigint."""
    return size(items).cast("bigint")


def literal_array(values: Iterable[int]) -> Column:
    """A constant array of bigints. It is one node in the plan, however long it is."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_up_to(ascending: Sequence[int], value: Column) -> Column:
    """How many of some sorted constants are at most ``value``, by binary search."""
    table = literal_array(ascending)
    steps = [
        lit(1 << power) for power in reversed(range(len(ascending).bit_length() + 1))
    ]

    def advance(found: Column, step: Column) -> Column:
        return when(get(table, found + step - 1) <= value, found + step).otherwise(
            found
        )

    return aggregate(array(*steps), lit(0), advance)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Integer division, exact for all bigints."""
    return call_function("div", dividend, divisor)


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array. Doubling takes n log n steps, where appending takes n²."""

    def add_earlier(sums: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return transform(sums, lambda own, i: own + zeroifnull(get(sums, i - distance)))

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, add_earlier
        )

    return let(numbers, scan)


def match_end_offsets(gaps: Column, matches: Column) -> Column:
    """Where each match ends, in code points, given the text between and around the matches."""
    before = F.slice(gaps, 1, size(matches))
    return prefix_sums(zip_with(before, matches, lambda a, b: length(a) + length(b)))


def interleave(gaps: Column, items: Column) -> Column:
    """Undo a split, with ``items`` in the places of the separators."""
    return array_join(
        zip_with(gaps, items, lambda gap, item: concat_ws("", gap, item)), ""
    )
