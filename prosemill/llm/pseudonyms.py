"""Format-preserving pseudonymisation of PII with a keyed Feistel network.

The network is a permutation of each format's valid values. Equal values get equal pseudonyms in all
documents, different values never collide, and the key holder can reverse it, all without a lookup
table or a shuffle. This is pseudonymisation, not certified encryption: small domains such as dates
are vulnerable to frequency analysis, and anyone who can read the job's query plans can see the key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    length,
    lit,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from prosemill.functions.binding import let
from prosemill.llm.expressions import array_length, interleave, match_end_offsets
from prosemill.llm.frames import with_struct_fields
from prosemill.llm.personal_formats import FORMATS, PiiFormat, make_symbol

FEISTEL_ROUNDS = 10

# A match must not be part of a longer word or a longer dotted number.
_LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?![\p{L}\p{N}]|\.\d)"
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def feistel(symbols: Column, tweak: Column, key: str, inverse: bool = False) -> Column:
    """Permute an array of mixed-radix symbols.

    The two halves are the even and the odd indexes. Each round adds a keyed SHA-256 digest of one
    half to the other, element-wise and modulo the radix.
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds = sequence(lit(1), lit(FEISTEL_ROUNDS))

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def add_digest(digest: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                shift = pmod(xxhash64(digest, index), symbol.radix) * (
                    -1 if inverse else 1
                )
                shifted = make_symbol(
                    pmod(symbol.value + shift, symbol.radix), symbol.radix
                )
                return when(is_active(index), shifted).otherwise(symbol)

            return transform(state, shift_symbol)

        round_input = transform(
            state, lambda s, i: when(is_active(i), -s.radix).otherwise(s.value)
        )
        message = concat_ws(
            "|",
            key_digest,
            tweak,
            round_number.cast("string"),
            round_input.cast("string"),
        )
        return let(sha2(message, 256), add_digest)

    return aggregate(reverse(rounds) if inverse else rounds, symbols, apply_round)


def _build_replacement(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a struct of a match's ``kind`` and new ``value``, or null if it fails validation."""

    def replace(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(
                    when(format_index == n, build_expr(f))
                    for n, f in enumerate(formats, 1)
                )
            )

        def write_replacement(symbols: Column) -> Column:
            new_value = dispatch_by_format(lambda f: f.write(value, symbols))
            return struct(kind.alias("kind"), new_value.alias("value"))

        kind = element_at(array(*(lit(f.kind) for f in formats)), format_index)
        return let(
            dispatch_by_format(lambda f: f.read(value)),
            lambda parsed: when(
                parsed.isNotNull(),
                let(feistel(parsed, kind, key, inverse), write_replacement),
            ),
        )

    format_matches = array(*(value.rlike(rf"\A(?:{f.pattern})\z") for f in formats))
    return let(array_position(format_matches, True).cast("int"), replace)


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    pattern = (
        f"{_LEFT_BOUNDARY}(?:{'|'.join(f.pattern for f in formats)}){_RIGHT_BOUNDARY}"
    )

    def build_result(new_text: Column, spans: Column) -> Column:
        count = array_length(spans).alias("n_pii")
        return struct(new_text.alias("text"), count, spans.alias("pii_spans"))

    def splice(gaps: Column, matches: Column, replacements: Column) -> Column:
        def build_span(replacement: Column, end: Column) -> Column:
            start = end - length(replacement.value)
            return when(replacement.isNotNull(), struct(replacement.kind, start, end))

        values = zip_with(
            replacements, matches, lambda new, old: coalesce(new.value, old)
        )
        spans = array_compact(
            zip_with(replacements, match_end_offsets(gaps, values), build_span)
        )
        return let(
            spans.cast(_SPANS_TYPE),
            lambda pii_spans: build_result(interleave(gaps, values), pii_spans),
        )

    def rewrite(matches: Column) -> Column:
        replacements = transform(
            matches, lambda value: _build_replacement(value, key, formats, inverse)
        )
        parts = struct(
            split(text, pattern).alias("gaps"), replacements.alias("changes")
        )
        return when(
            size(matches) > 0, let(parts, lambda p: splice(p.gaps, matches, p.changes))
        )

    # Prefilter on a digit or an at sign: every format contains one, and the check is far cheaper.
    all_matches = regexp_extract_all(text, lit(pattern), 0)
    rewritten = when(text.rlike("[0-9@]"), let(all_matches, rewrite))
    return coalesce(rewritten, build_result(text, array().cast(_SPANS_TYPE)))


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms, and add ``n_pii`` and ``pii_spans``.

    The default formats are card numbers (Luhn check), IBANs (mod 97), US social security numbers,
    IPv4 addresses, phone numbers, e-mail addresses and calendar dates. A pseudonym is valid, and
    preserves the length, separators and letter case of the original. Matches that fail validation
    are left unchanged. Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points.

    Rows are processed independently, so duplicate rows give duplicate results, and empty input gives
    empty output. Null or empty text is unchanged and has no spans. Long text is processed in full.
    Other columns are preserved, unless their names collide with the added ones.
    """
    return with_struct_fields(
        docs, _replace_pii(col("text"), key, formats, inverse=False)
    )


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and formats."""
    return with_struct_fields(
        docs, _replace_pii(col("text"), key, formats, inverse=True)
    )
