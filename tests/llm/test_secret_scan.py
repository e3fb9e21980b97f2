"""Tests for secret scanning. All credentials are synthetic."""

import random
import re

from prosemill.llm.secret_scan import BASE_DETECTORS, scan_secrets
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
)
from tests.support import collect_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", f"(?ai){ASSIGNMENT_PATTERN}", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def base_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def findings(docs, *fields, **kwargs):
    rows = sorted(scan_secrets(docs, **kwargs).collect())
    return [
        [tuple(finding[field] for field in fields) for finding in row.findings]
        for row in rows
    ]


def test_base_detector_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = ["token", "ToKeN=", "api_key", "paſſwd", "secret:", "AKIA", "Q7Z2Q7"]
    fragments += [*"=: \"'\n📄é", "0123456789abcde", "0123456789abcdef"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3_000)
    ]
    texts.append(LONG_TEXT + " token=abcdefgh" * 20_000)
    expected = list(map(base_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    docs = make_documents(spark, texts)
    assert findings(docs, "kind", "start", "end", detectors=BASE_DETECTORS) == expected


def test_repository_ownership_distinguishes_examples_from_leaks(spark):
    repos_by_secret = {
        "Tut0r1alKey": ["ann/a", "bob/a", "cyd/a", "cyd/a"],
        "L3akedByAnn": ["ann/a", "ann/a", "ann/b", "ann/c", "ann/d", "ann/e"],
        "F0rkedOnce9": ["ann/a", None],
        "InManyF0rks": ["ann/a", "ann/b", "ann/c", "bob/a"],
        "changeme123": ["bob/a"],
    }
    texts = [
        f"token = '{secret}'"
        for secret, repos in repos_by_secret.items()
        for _ in repos
    ]
    docs = make_documents(spark, texts, source=sum(repos_by_secret.values(), []))
    assert findings(
        docs, "repositories", "owners", "verdict", example_repositories=4
    ) == [
        *[[(3, 3, "example")]] * 4,
        *[[(5, 1, "owner_specific")]] * 6,
        *[[(2, 2, "shared")]] * 2,
        *[[(4, 2, "example")]] * 4,
        [(1, 1, "placeholder")],
    ]


def test_additional_detectors_report_exact_secret_spans(spark):
    secrets = {
        "prefixed": "ghp_" + "Zy9" * 12,
        "jwt": "eyJ" + ".".join(["Qx7_Qx7_Qx7"] * 3),
        "url": "hunt3r!Two",
        "pem": "Tm90QUtleQ" * 4 + "\nQQ==",
    }
    text = "{prefixed} {jwt} db://me:{url}@host -----BEGIN PRIVATE KEY-----\n{pem}\n-----END"
    text = text.format(**secrets)
    (spans,) = findings(make_documents(spark, [text]), "kind", "secret_start", "end")
    assert {kind: text[start:end] for kind, start, end in spans} == secrets


def test_returns_one_result_per_edge_case_or_duplicate_row(spark):
    assert collect_rows(scan_secrets(make_edge_case_documents(spark))) == [
        (row[0], []) for row in EDGE_CASE_ROWS
    ]
    leak_df = make_documents(spark, ["passwd: Zq81kfPw"])
    assert (
        findings(leak_df.union(leak_df), "secret_start", "verdict")
        == [[(8, "owner_specific")]] * 2
    )
    assert scan_secrets(leak_df.limit(0)).count() == 0
