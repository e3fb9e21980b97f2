"""Tests for PII pseudonymization. All numbers, addresses and keys are synthetic."""

import ipaddress
import re
from datetime import date, timedelta

import pytest

from prosemill.llm.personal_formats import date_format
from prosemill.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.support import make_documents, make_edge_case_documents
from tests.support import collect_rows

SECRET_KEY = "a test key"


def passes_luhn(value):
    digits = map(int, reversed(re.findall(r"\d", value)))
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


PII_CASES = [
    (
        "card",
        "4111111111111111",
        lambda pseudonym: passes_luhn(pseudonym) and pseudonym[0] == "4",
    ),
    ("card", "3782-822463-10005", passes_luhn),
    (
        "iban",
        "GB82 WEST 1234 5698 7654 32",
        lambda pseudonym: passes_mod_97(pseudonym) and pseudonym[:2] == "GB",
    ),
    ("ssn", "667-05-1120", re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match),
    ("ipv4", "192.0.12.255", ipaddress.IPv4Address),
    ("phone", "+1 (017) 555-0113", lambda pseudonym: pseudonym.startswith("+1 (")),
    ("phone", "+44 20 7946 0958", lambda pseudonym: pseudonym.startswith("+44 ")),
    (
        "email",
        "René.o_7@mail.example.com",
        lambda pseudonym: pseudonym.endswith(".com"),
    ),
    ("date", "2024-02-29", date.fromisoformat),
]


def pseudonymize_texts(spark, texts, key=SECRET_KEY, **kwargs):
    result_df = pseudonymize(make_documents(spark, texts), key, **kwargs)
    return [text for _, text in collect_rows(result_df, "doc_id", "text")]


def get_character_classes(value):
    return [
        (c.isdigit(), c.isupper(), c.islower()) if c.isalnum() else c for c in value
    ]


def test_pseudonyms_are_valid_preserve_format_and_match_reported_spans(spark):
    text = "📄 " + ", then ".join(value for _, value, _ in PII_CASES) + "."
    (row,) = pseudonymize(make_documents(spark, [text]), SECRET_KEY).collect()
    assert row.n_pii == len(PII_CASES)
    restored = row.text
    for (kind, value, is_valid), span in zip(PII_CASES, row.pii_spans, strict=True):
        pseudonym = row.text[span.start : span.end]
        assert (
            span.kind == kind
            and pseudonym != value
            and get_character_classes(pseudonym) == get_character_classes(value)
            and is_valid(pseudonym)
        )
        restored = restored[: span.start] + value + restored[span.end :]
    assert restored == text


def test_pseudonyms_are_consistent_across_documents_and_formats_but_differ_by_key(
    spark,
):
    texts = [
        "4111111111111111",
        "4111 1111 1111 1111",
        "ann@example.org",
        "ANN@EXAMPLE.ORG",
    ]
    texts += ["+1 202-555-0113", "202.555.0113", "1999-12-31", "31.12.1999"]
    card, spaced, lower, upper, international, local, iso, dotted = pseudonyms = (
        pseudonymize_texts(spark, texts)
    )
    assert card == spaced.replace(" ", "") and lower == upper.lower()
    assert (
        international[3:] == local.replace(".", "-")
        and iso.split("-") == dotted.split(".")[::-1]
    )
    assert not set(pseudonyms) & set(pseudonymize_texts(spark, texts, "another key"))


def test_pseudonymization_is_a_permutation_of_the_value_domain(spark):
    addresses = [".".join(f"{number:04}") for number in range(10_000)]
    permuted = pseudonymize_texts(spark, addresses)
    assert sorted(permuted) == addresses
    assert sum(map(str.__eq__, permuted, addresses)) < 10


def test_date_pseudonyms_are_unique_and_in_range(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73_049, 16), 73_048]
    ]
    permuted = set(map(date.fromisoformat, pseudonymize_texts(spark, dates)))
    assert len(permuted) == len(dates) and {day.year for day in permuted} == set(
        range(1900, 2100)
    )


def test_depseudonymize_round_trips_long_text_with_many_values(spark):
    docs = make_documents(
        spark, ["; ".join(value for _, value, _ in PII_CASES * 1_000)]
    )
    pseudonymized_df = pseudonymize(docs, SECRET_KEY)
    assert collect_rows(
        depseudonymize(pseudonymized_df, SECRET_KEY), "text", "n_pii"
    ) == [(docs.first().text, 9_000)]


def test_invalid_values_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "666-12-3456",
        "1.2.3.256",
    ]
    texts += [
        "2023-02-29",
        "1850-01-01",
        "1.2.3.4.5",
        "x4111111111111111",
        "Version 2.0",
        "a@b",
    ]
    assert pseudonymize_texts(spark, texts) == texts


def test_only_selected_formats_are_pseudonymized(spark):
    texts = ["31/12/1999", "192.0.2.1"]
    date_text, address = pseudonymize_texts(
        spark, texts, formats=[date_format("dd/mm/yyyy")]
    )
    assert date_text != texts[0] and address == texts[1]


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents(spark)
    result_df = pseudonymize(docs, SECRET_KEY)
    expected = [
        (*row, 0, []) for row in collect_rows(docs, "doc_id", "text", "_result")
    ]
    assert (
        collect_rows(result_df, "doc_id", "text", "_result", "n_pii", "pii_spans")
        == expected
    )
    assert pseudonymize(docs.limit(0), SECRET_KEY).count() == 0
    with pytest.raises(ValueError, match="key"):
        pseudonymize(docs, "")
