"""PII formats: how each is detected, validated, and converted to and from symbols.

A symbol is a struct of a ``value`` and its ``radix``. A format reads a valid value as an array of
symbols, and writes any array with the same radices as another valid value of the same layout.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    concat,
    concat_ws,
    date_add,
    datediff,
    element_at,
    format_string,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from prosemill.functions.binding import let
from prosemill.llm.expressions import interleave, int_div

# A character is replaced by another from the same alphabet. Upper-case alphabets mirror the
# lower-case ones, so that a value's pseudonym does not depend on its case.
_LETTERS = (
    ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = (digits, *_LETTERS, *(letters.upper() for letters in _LETTERS))
_ALPHABET_CHAR_CLASS = f"[{''.join(_ALPHABETS)}]"

# Dates are permuted within the years 1900 to 2099, which have 17 x 4,297 days.
_MIN_DATE = date(1900, 1, 1)
_ERAS, _DAYS_PER_ERA = 17, 4297


@dataclass(frozen=True)
class PiiFormat:
    """One kind of PII. ``read`` returns null for a ``pattern`` match that fails validation."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def make_symbol(value: Column, radix: Column | int) -> Column:
    """Build a symbol struct for a ``value`` less than ``radix``."""
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def _find_alphabet(character: Column) -> Column:
    alphabets = split(lit(" ".join(_ALPHABETS)), " ")
    return F.filter(alphabets, lambda alphabet: alphabet.contains(character))[0]


def _extract_alphanumerics(value: Column) -> Column:
    return regexp_extract_all(value, lit(_ALPHABET_CHAR_CLASS), 0)


def _to_symbols(value: Column) -> Column:
    """Convert each letter and digit to a symbol, skipping separators."""
    return transform(
        _extract_alphanumerics(value),
        lambda c: let(
            _find_alphabet(c),
            lambda alphabet: make_symbol(position(c, alphabet) - 1, length(alphabet)),
        ),
    )


def _replace_symbols(value: Column, symbols: Column) -> Column:
    """Replace the value's letters and digits with ``symbols``, preserving separators and case."""
    new_chars = zip_with(
        _extract_alphanumerics(value),
        symbols,
        lambda c, symbol: substr(_find_alphabet(c), symbol.value + 1, lit(1)),
    )
    return interleave(split(value, _ALPHABET_CHAR_CLASS), new_chars)


def _skip_symbols(symbols: Column, count: Column | int) -> Column:
    return F.slice(symbols, count + 1, size(symbols))


def _split_numbers(value: Column) -> Column:
    return split(value, "[.-]").cast("array<int>")


def _luhn_check_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = 2 * digit.value - when(digit.value > 4, 9).otherwise(0)
        return when(index % 2 == 0, doubled).otherwise(digit.value)

    total = aggregate(
        transform(reverse(payload), weight_digit), lit(0), lambda acc, x: acc + x
    )
    return pmod(-total, 10)


def _read_card(value: Column) -> Column:
    def extract_middle_digits(number: Column) -> Column:
        payload = F.slice(number, 1, size(number) - 1)
        return when(
            _luhn_check_digit(payload) == element_at(number, -1).value,
            _skip_symbols(payload, 1),
        )

    return let(_to_symbols(value), extract_middle_digits)


def _write_card(value: Column, middle: Column) -> Column:
    """Keep the first digit, which identifies the card network, and recompute the check digit."""
    payload = concat(_to_symbols(substring(value, 1, 1)), middle)
    return _replace_symbols(
        value,
        let(payload, lambda p: array_append(p, make_symbol(_luhn_check_digit(p), 10))),
    )


def _iban_check_digits(value: Column, account: Column) -> Column:
    def update_remainder(acc: Column, symbol: Column) -> Column:
        as_letter = acc * 100 + symbol.value + 10
        return (
            when(symbol.radix == 10, acc * 10 + symbol.value).otherwise(as_letter) % 97
        )

    remainder = aggregate(
        concat(account, _to_symbols(substring(value, 1, 2))), lit(0), update_remainder
    )
    return format_string("%02d", 98 - remainder * 100 % 97)


def _read_iban(value: Column) -> Column:
    return let(
        _to_symbols(substr(value, lit(5))),
        lambda account: when(
            _iban_check_digits(value, account) == substring(value, 3, 2), account
        ),
    )


def _write_iban(value: Column, account: Column) -> Column:
    account_text = _replace_symbols(substr(value, lit(5)), account)
    return concat(
        substring(value, 1, 2), _iban_check_digits(value, account), account_text
    )


def _read_phone(value: Column) -> Column:
    """Read the digits after the country code, which is 1, 7 or assumed to be three digits long."""
    code_length = (
        when(value.rlike(r"\A(\+[17]|1[ .-])"), 1)
        .when(value.startswith("+"), 3)
        .otherwise(0)
    )
    return let(_to_symbols(value), lambda number: _skip_symbols(number, code_length))


def _write_phone(value: Column, national: Column) -> Column:
    country_code = let(
        _to_symbols(value),
        lambda number: F.slice(number, 1, size(number) - size(national)),
    )
    return _replace_symbols(value, concat(country_code, national))


def _read_ssn(value: Column) -> Column:
    """Read an SSN, which is valid if no part is zero and the area is neither 666 nor above 899."""
    area, group, serial = (_split_numbers(value)[index] for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_index = area - 1 - (area > 666).cast("int")
    parts = array(
        make_symbol(area_index, 898),
        make_symbol(group - 1, 99),
        make_symbol(serial - 1, 9999),
    )
    return when(is_valid, parts)


def _write_ssn(value: Column, parts: Column) -> Column:
    area, group, serial = (parts[index].value + 1 for index in range(3))
    return format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
    )


def _read_ipv4(value: Column) -> Column:
    """Encode each octet so that its replacement has the same number of digits."""

    def encode_octet(octet: Column) -> Column:
        short_octet = when(octet < 10, make_symbol(octet, 10)).when(
            octet < 100, make_symbol(octet - 10, 90)
        )
        return short_octet.otherwise(make_symbol(octet - 100, 156))

    octets = _split_numbers(value)
    return when(array_max(octets) < 256, transform(octets, encode_octet))


def _write_ipv4(value: Column, octets: Column) -> Column:
    def decode_octet(octet: Column) -> Column:
        return octet.value + when(octet.radix == 10, 0).when(
            octet.radix == 90, 10
        ).otherwise(100)

    return array_join(transform(octets, decode_octet).cast("array<string>"), ".")


def _strip_tld(address: Column) -> Column:
    return regexp_replace(address, r"[^.]++\z", "")


def _write_email(value: Column, symbols: Column) -> Column:
    tld = substring_index(value, ".", -1)
    return concat(_replace_symbols(_strip_tld(value), symbols), tld)


def date_format(layout: str) -> PiiFormat:
    """Build the format for dates in a layout of ``yyyy``, ``mm`` and ``dd``, such as ``dd/mm/yyyy``.

    A date gets the same pseudonym in every layout.
    """
    fields = ("yyyy", "mm", "dd")
    iso_to_layout = layout.replace("yyyy", "$1").replace("mm", "$2").replace("dd", "$3")

    def read(value: Column) -> Column:
        iso_date = concat_ws(
            "-", *(substring(value, layout.index(f) + 1, len(f)) for f in fields)
        )

        def encode_day_offset(day_offset: Column) -> Column:
            era = int_div(day_offset, lit(_DAYS_PER_ERA))
            day_of_era = day_offset % _DAYS_PER_ERA
            parts = array(
                make_symbol(era, _ERAS), make_symbol(day_of_era, _DAYS_PER_ERA)
            )
            return when(day_offset.between(0, _ERAS * _DAYS_PER_ERA - 1), parts)

        return let(
            datediff(iso_date.try_cast("date"), lit(_MIN_DATE)), encode_day_offset
        )

    def write(value: Column, parts: Column) -> Column:
        new_date = date_add(
            lit(_MIN_DATE), parts[0].value * _DAYS_PER_ERA + parts[1].value
        )
        return regexp_replace(
            new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", iso_to_layout
        )

    return PiiFormat("date", re.sub("[ymd]", r"\\d", re.escape(layout)), read, write)


EMAIL = PiiFormat(
    "email",
    r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    lambda value: _to_symbols(_strip_tld(value)),
    _write_email,
)
CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    _read_card,
    _write_card,
)
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
    _read_iban,
    _write_iban,
)
SSN = PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _read_ssn, _write_ssn)
IPV4 = PiiFormat(
    "ipv4", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _read_ipv4, _write_ipv4
)
PHONE = PiiFormat(
    "phone",
    r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9](?:[ -]?\d){7,14}",
    _read_phone,
    _write_phone,
)
DATES = tuple(map(date_format, ("yyyy-mm-dd", "dd.mm.yyyy", "mm/dd/yyyy")))

FORMATS = (EMAIL, CARD, IBAN, SSN, IPV4, PHONE, *DATES)
