"""Tests for parsing service replies. All replies are synthetic."""

import json
import random

from prosemill.functions import replies
from tests.awkward_corpus import JSON_VALUES, generate_model_reply, generate_text
from tests.support import evaluate_column_function


def expected_verdict(reply):
    def reject_constant(constant):
        raise ValueError(constant)

    if reply is None:
        return "failed", False
    try:
        parsed = json.loads(reply, parse_constant=reject_constant)
    except ValueError:
        return "fallback", "true" in reply.lower()
    match parsed:
        case {"answer": bool(answer)}:
            return "json", answer
        case {"answer": _}:
            return "not_boolean", None
    return "no_answer", False


def verdicts(spark, texts):
    return [
        tuple(verdict.values())
        for verdict in evaluate_column_function(spark, replies.parse_verdict, texts)
    ]


def test_parses_each_verdict_basis(spark):
    cases = {
        '{"answer": true}': ("json", True),
        '{"reasoning": "true", "answer": false}': ("json", False),
        '{"answer": true, "answer": false}': ("json", False),
        '{"answer": true, "answer": 1}': ("not_boolean", None),
        '{"answer": null}': ("not_boolean", None),
        '{"answer": "true"}': ("not_boolean", None),
        '{"result": {"answer": true}}': ("no_answer", False),
        '[{"answer": true}]': ("no_answer", False),
        "true": ("no_answer", False),
        "null": ("no_answer", False),
        '{"answer": false} true': ("fallback", True),
        '<output>{"reasoning": "true", "answer": false}</output>': ("fallback", True),
        "not TRUE": ("fallback", True),
        "": ("fallback", False),
        None: ("failed", False),
    }
    assert dict(zip(cases, verdicts(spark, list(cases)))) == cases


def test_verdicts_match_strict_json_parser(spark):
    rng = random.Random(5)
    tokens = [
        *JSON_VALUES,
        *'{}[],:"\\ \n\t\x00\x0c/#',
        '"answer"',
        '"end"',
        '{"answer":',
    ]
    tokens += ['"\\ud800"', "1e999", "9" * 30, "-Infinity"]

    def mutate(text):
        offset = rng.randint(0, len(text))
        return (
            text[:offset]
            + generate_text(rng, tokens, 1)
            + text[offset + rng.randint(0, 1) :]
        )

    texts = [generate_model_reply(rng) for _ in range(8_000)]
    texts += [mutate(text) for text in texts if text]
    texts += [generate_text(rng, tokens, 4) for _ in range(8_000)]
    results = verdicts(spark, texts)
    assert [
        (text, actual)
        for text, actual in zip(texts, results)
        if actual != expected_verdict(text)
    ] == []


def test_unwrap_output_tag(spark):
    cases = {
        "x<output>\xa0a\nb </output><output>c</output>": "a\nb",
        "<output></output>": "",
        " <OUTPUT>x</OUTPUT> ": " <OUTPUT>x</OUTPUT> ",
        "</output><output>": "</output><output>",
        None: None,
    }
    assert evaluate_column_function(
        spark, replies.unwrap_output_tag, list(cases)
    ) == list(cases.values())


def test_job_id_must_be_a_top_level_string(spark):
    cases = {
        '{"queue": 3, "pdf_id": "a\\"\\u00e9"}': 'a"é',
        '{"pdf_id": ""}': "",
        '{"pdf_id": 7}': None,
        '{"pdf_id": ["a"]}': None,
        '{"job": {"pdf_id": "a"}}': None,
        '{"pdf_id": "a"': None,
    }
    assert evaluate_column_function(spark, replies.job_id, list(cases)) == list(
        cases.values()
    )


def test_page_count_must_be_a_json_integer(spark):
    cases = {
        "12": 12,
        "-3": -3,
        "12.0": None,
        "1e2": None,
        '"12"': None,
        "true": None,
        "[1]": None,
    }
    poll_replies = [
        f'{{"status": "completed", "num_pages": {pages}}}' for pages in cases
    ]
    decisions = evaluate_column_function(spark, replies.job_decision, poll_replies)
    assert [decision["num_pages"] for decision in decisions] == list(cases.values())
