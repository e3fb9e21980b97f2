import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from prosemill.llm import quality
from tests.awkward_corpus import generate_text
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    split_words,
)
from tests.support import make_df, collect_rows

BASE_METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "A ", "a\n", "\n", "\r", "\x0b", "\xa0", "#", "<📄 "]
    texts = [generate_text(rng, rng.sample(fragments, 4), 60) for _ in range(2_000)]
    quality_df = quality.build_quality_table(make_documents(spark, texts))
    assert collect_rows(quality_df, *BASE_METRIC_COLUMNS) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]


def test_each_rule_sets_its_failure_bit_and_policies_apply_to_persisted_table(
    spark, output
):
    rng = random.Random(3)

    def make_lines(template):
        return "\n".join(template.format(generate_prose(rng, 6)) for _ in range(5))

    texts_by_rule = {
        "too_short": "Nine words are just one too few for this.",
        "repeated_phrases": make_lines("{} and these same five words."),
        "symbols": make_lines("{} #tag."),
        "shouting": make_lines("{}.").upper(),
        "few_letters": generate_prose(rng, 30, "0123456789") + ".",
        "repeated_lines": make_lines("{}.\nShare."),
        "odd_word_length": " ".join("abcdefghijklmnop") + ".",
        "bullet_list": make_lines("- {}."),
        "teasers": make_lines("{}..."),
        "few_sentences": make_lines("{}"),
    }
    docs = make_documents(
        spark, [*texts_by_rule.values(), make_lines("- {}"), make_lines("{}.")]
    )
    quality.build_quality_table(docs, output)
    quality_df = spark.read.parquet(output)
    assert list(texts_by_rule) == [rule.name for rule in quality.RULES]
    bitmasks = [1 << rule.bit for rule in quality.RULES]
    assert collect_rows(quality_df, "doc_id", "failure_bits") == list(
        enumerate([*bitmasks, 128 + 512, 0])
    )

    def get_passing_rows(policy):
        passing_df = quality.apply_policy(quality_df, policy).filter("kept")
        return collect_rows(passing_df, "doc_id", "policy_version")

    assert get_passing_rows(quality.BASE_POLICY) == [
        (doc_id, 1) for doc_id in range(2, 12)
    ]
    assert get_passing_rows(quality.CURRENT_POLICY) == [
        (doc_id, 2) for doc_id in (5, 6, 7, 8, 9, 11)
    ]


def test_ablation_matches_reevaluating_policy_with_each_rule_changed(spark):
    rng = random.Random(4)
    policy = quality.CURRENT_POLICY
    failures = [set(rng.sample(quality.RULES, rng.randint(0, 3))) for _ in range(400)]

    def get_passing_ids(fatal, minor):
        failed_names = [
            {rule.name for rule in failed_rules} for failed_rules in failures
        ]
        return {
            n
            for n, names in enumerate(failed_names)
            if not names & fatal and len(names & minor) <= 1
        }

    fatal = set(policy.fatal)
    minor = set(policy.minor)
    expected = []
    for rule in quality.RULES:
        recovered_ids = get_passing_ids(
            fatal - {rule.name}, minor - {rule.name}
        ) - get_passing_ids(fatal, minor)
        dropped_ids = get_passing_ids(fatal, minor) - get_passing_ids(
            fatal | {rule.name}, minor
        )
        failure_count = sum(rule in failed_rules for failed_rules in failures)
        expected.append(
            (
                2,
                rule.name,
                failure_count,
                len(recovered_ids),
                sum(recovered_ids),
                len(dropped_ids),
            )
        )
    rows = [
        (sum(1 << rule.bit for rule in failed_rules), n)
        for n, failed_rules in enumerate(failures)
    ]
    quality_df = make_df(spark, rows, "failure_bits bigint, n_words bigint")
    assert collect_rows(quality.ablate_rules(quality_df, [policy])) == sorted(expected)


def test_rejects_invalid_rules_and_policies(spark):
    docs = make_documents(spark, [])
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_quality_table(docs, rules=quality.RULES[:1] * 2)
    with pytest.raises(ValueError, match="unknown rules: typo"):
        quality.apply_policy(docs, replace(quality.BASE_POLICY, minor=("typo",)))


def test_returns_one_result_per_edge_case_row(spark):
    docs = make_edge_case_documents(spark)
    result_df = quality.apply_policy(quality.build_quality_table(docs))
    assert collect_rows(result_df, *BASE_METRIC_COLUMNS, "kept") == [
        (r[0], *reference_metrics(r[1]), False) for r in EDGE_CASE_ROWS
    ]
    assert quality.ablate_rules(quality.build_quality_table(docs.limit(0))).count() == 0
