"""Quality filtering based on a table of per-document rule failures.

Scanning the text is the expensive step, so it happens once: :func:`build_quality_table` computes
text metrics and sets one bit per failed rule. A policy is just a bitmask over those bits, so
evaluating a new policy, or the impact of each rule, reads only a few numbers per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    btrim,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from prosemill.functions.binding import let
from prosemill.llm.expressions import WORD, text_or_empty, words
from prosemill.llm.frames import store, with_struct_fields
from prosemill.sources.storage import escape_glob

WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure condition on the text metrics. Its ``bit`` must never be reused by another rule."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail a ``fatal`` rule, or more than ``tolerance`` of the ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 1


RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(4, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(
        6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule(7, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(8, "teasers", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(9, "few_sentences", "100 * n_sentence_lines < 12 * n_lines"),
)

BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbols", "shouting", "few_letters"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "bullet_list",
        "teasers",
        "few_sentences",
    ),
)


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Items must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_key, next_key = (key(get(sorted_items, i + step)) for step in (-1, 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a five-word window that occurs more than once in the text.

    Windows are first sorted as integers, with the hash in the high bits and the position in the low
    bits. Only windows with a duplicate hash are then expanded into words and compared.
    """

    def encode_window(word: Column, start: Column) -> Column:
        following = (get(tokens, start + step) for step in range(1, WINDOW_WORDS))
        return shiftleft(F.hash(word, *following).cast("bigint"), 32).bitwiseOR(start)

    def expand_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND((1 << 32) - 1).cast("int")
        window = F.slice(tokens, start + 1, WINDOW_WORDS)
        return struct(window.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    # The last four windows are truncated, each to a different length, so they are never duplicates.
    candidates = _filter_duplicates(
        transform(tokens, encode_window), lambda encoded: shiftright(encoded, 32)
    )
    repeated = _filter_duplicates(
        transform(candidates, expand_window), lambda window: window.words
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts available to rules. The text must not be null.

    Lines are split on LF, and count only if they contain a word. Characters are code points.
    """

    def build_metrics(parts: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(parts.lines, lambda line: line.rlike(pattern)))

        def count_matching_endings(pattern: str) -> Column:
            return size(F.filter(endings, lambda ending: ending.rlike(pattern)))

        trimmed = transform(parts.lines, lambda line: btrim(line, lit(" \t\r")))
        endings = transform(trimmed, lambda line: right(line, lit(3)))
        word_chars = length(concat_ws("", parts.words))
        counts = {
            "n_words": size(parts.words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_letters": word_chars
            - regexp_count(text, lit(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(parts.lines),
            "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣▪]"),
            "n_ellipsis_lines": count_matching_endings(r"(\.\.\.|…)\z"),
            "n_sentence_lines": count_matching_endings(r"""[.!?。！？।؟]["'”»)]?\z"""),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(struct(words(text).alias("words"), lines.alias("lines")), build_metrics)


def build_quality_table(
    docs: DataFrame, output_dir: str | None = None, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Write each row's ``doc_id``, text metrics and ``failure_bits``, and read the table back.

    The metrics come from :func:`compute_text_metrics`. The table is written to a new ``output_dir``,
    by default under the shared scratch directory. Null or empty text has all-zero metrics, and so is
    too short. Long text is measured in full. Rows are processed independently: duplicate rows and
    null ids each get an output row, and empty input gives empty output. A metric exactly at a
    threshold passes. Other columns are ignored, whatever their names.
    """
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    metrics = with_struct_fields(texts, compute_text_metrics(col("text"))).drop("text")
    flags = (when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules)
    quality_table = metrics.withColumn(
        "failure_bits", sum(flags, lit(0).cast("bigint"))
    )
    if output_dir is None:
        return store(quality_table, "quality-ledger")
    quality_table.write.parquet(output_dir)
    return docs.sparkSession.read.schema(quality_table.schema).parquet(
        escape_glob(output_dir)
    )


def _build_bitmask(rule_names: Iterable[str], rules: Sequence[QualityRule]) -> int:
    bit_by_name = {rule.name: rule.bit for rule in rules}
    if unknown := sorted(set(rule_names) - bit_by_name.keys()):
        raise ValueError(f"the policy names unknown rules: {', '.join(unknown)}")
    return reduce(lambda mask, name: mask | 1 << bit_by_name[name], rule_names, 0)


def passes_policy(
    bits: Column, policy: QualityPolicy, rules: Sequence[QualityRule] = RULES
) -> Column:
    """Return whether a document with these failure bits passes the policy."""
    fatal, minor = (
        bits.bitwiseAND(_build_bitmask(names, rules))
        for names in (policy.fatal, policy.minor)
    )
    return (fatal == 0) & (bit_count(minor) <= policy.tolerance)


def apply_policy(
    quality_table: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that decided it to a quality table."""
    passes = passes_policy(col("failure_bits"), policy, rules)
    return quality_table.withColumns(
        {"kept": passes, "policy_version": lit(policy.version)}
    )


def ablate_rules(
    quality_table: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Report the impact of each rule under each policy. Empty input gives empty output.

    ``failed`` counts the documents that fail the rule. Of those, ``regained`` (with
    ``regained_words`` words) would be kept without it, and ``lost`` are kept now but would be
    rejected if it were fatal. The table is first aggregated by bit pattern, so additional rules and
    policies cost very little.
    """
    bits = col("failure_bits")
    pattern_counts = quality_table.groupBy(bits).agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )

    def build_effect(policy: QualityPolicy, rule: QualityRule) -> Column:
        fails_rule = bits.bitwiseAND(1 << rule.bit) != 0
        passes = passes_policy(bits, policy, rules)
        passes_without_rule = passes_policy(
            bits.bitwiseAND(~(1 << rule.bit)), policy, rules
        )
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            fails_rule.alias("failed"),
            (passes_without_rule & ~passes).alias("regained"),
            (fails_rule & passes).alias("lost"),
        )

    def sum_if(condition_col: str, value_col: str) -> Column:
        return F.sum(when(col(condition_col), col(value_col)).otherwise(0))

    effects = array(
        *(build_effect(policy, rule) for policy in policies for rule in rules)
    )
    return (
        pattern_counts.select("n", "words", inline(effects))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("failed", "n").alias("failed"),
            sum_if("regained", "n").alias("regained"),
            sum_if("regained", "words").alias("regained_words"),
            sum_if("lost", "n").alias("lost"),
        )
    )
