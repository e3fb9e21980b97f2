"""Reports on cleaning rule impact and residual markup, for tuning rules on the full corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    col,
    count_if,
    size,
    struct,
    when,
)

from prosemill.functions.markup import (
    MARKDOWN_RULES,
    MMD_AND_BRACE_RULES,
    Rule,
    apply_rules,
    clean_file,
)
from prosemill.functions.text import char_count, count_occurrences, words
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.reports.totals import aggregate_to_rows, total

# Markup tokens that should not appear in the training data.
MARKUP_TOKENS = ("#", "|", "$", "*", "\\", "{", "}", "<br>", "Keywords:", "Kata kunci:")


def _trace_rules(documents_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each rule to ``body`` once, in order, and return ``pdf_id`` with a ``trace`` struct.

    ``trace.chars[n]`` is the text length after ``n`` rules, and ``trace.changed[n]`` indicates
    whether the next rule modified the text.
    """
    text = col("body")
    traced_df = documents_df.withColumn("chars_0", char_count(text))
    for step, rule in enumerate(rules, start=1):
        result = col("_result")
        length = when(result == text, col(f"chars_{step - 1}")).otherwise(
            char_count(result)
        )
        traced_df = traced_df.withColumn(
            "_result", apply_rules(text, [rule])
        ).withColumns(
            {f"changed_{step}": result != text, f"chars_{step}": length, "body": result}
        )
    trace = struct(
        array(*(f"chars_{step}" for step in range(len(rules) + 1))).alias("chars"),
        array(*(f"changed_{step}" for step in range(1, len(rules) + 1))).alias(
            "changed"
        ),
    )
    return with_pushdown_barrier(traced_df, "trace", trace).select("pdf_id", "trace")


def compute_rule_impact(documents_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the documents each rule modifies and the corpus characters before and after it."""
    lengths = col("trace.chars")
    changed = col("trace.changed")
    row_specs = (
        {
            "rule_number": index + 1,
            "rule": rule.name,
            "documents_changed": count_if(changed[index]),
            "chars_before": total(lengths[index]),
            "chars_after": total(lengths[index + 1]),
        }
        for index, rule in enumerate(rules)
    )
    return aggregate_to_rows(_trace_rules(documents_df, rules), row_specs)


def find_overcleaned_documents(
    documents_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return documents that lose over half their text, with the rule that removes the most."""
    lengths = col("trace.chars")
    chars_removed = array(
        *(lengths[index] - lengths[index + 1] for index in range(len(rules)))
    )
    metrics_df = _trace_rules(documents_df, rules).select(
        "pdf_id",
        lengths[0].alias("raw_chars"),
        lengths[len(rules)].alias("clean_chars"),
        array_position(chars_removed, array_max(chars_removed))
        .cast("int")
        .alias("worst_rule"),
        array_max(chars_removed).alias("worst_rule_chars"),
    )
    return metrics_df.filter(2 * col("clean_chars") < col("raw_chars"))


def count_residual_markup(
    documents_df: DataFrame,
    rules: Sequence[Rule],
    cleaner_name: str,
    tokens: Sequence[str] = MARKUP_TOKENS,
) -> DataFrame:
    """Count the documents containing each markup token after cleaning, and its occurrences."""
    cleaned_df = documents_df.select(clean_file(col("body"), rules).alias("text"))
    token_counts = array(*(count_occurrences(col("text"), token) for token in tokens))
    row_specs = (
        {
            "cleaner": cleaner_name,
            "mark": token,
            "documents": count_if(col("counts")[index] > 0),
            "occurrences": total(col("counts")[index]),
        }
        for index, token in enumerate(tokens)
    )
    return aggregate_to_rows(
        with_pushdown_barrier(cleaned_df, "counts", token_counts), row_specs
    )


def compare_dialects(markdown_df: DataFrame, mmd_df: DataFrame) -> DataFrame:
    """Compare cleaned length and word overlap for documents available in both dialects."""

    def summarize_dialect(
        files_df: DataFrame, rules: Sequence[Rule], dialect: str
    ) -> DataFrame:
        text = col("text")
        return with_pushdown_barrier(
            files_df, "text", clean_file(col("body"), rules)
        ).select(
            "pdf_id",
            char_count(text).alias(f"{dialect}_chars"),
            array_distinct(words(text)).alias(f"{dialect}_words"),
        )

    # Force a sort-merge join: both sides scale with the corpus, whatever the planner estimates.
    mmd_summary_df = summarize_dialect(mmd_df, MMD_AND_BRACE_RULES, "mmd").hint("merge")
    joined_df = summarize_dialect(markdown_df, MARKDOWN_RULES, "markdown").join(
        mmd_summary_df, "pdf_id"
    )
    shared_word_count = size(array_intersect("markdown_words", "mmd_words")).cast(
        "bigint"
    )
    return joined_df.withColumn("shared_words", shared_word_count).select(
        "pdf_id",
        "markdown_chars",
        "mmd_chars",
        "shared_words",
        (size("markdown_words") - col("shared_words")).alias("only_markdown"),
        (size("mmd_words") - col("shared_words")).alias("only_mmd"),
    )
