"""Build language model prompts and parse verdicts from the reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, octet_length, struct

from prosemill.functions.language import EXCERPT_CHARS, excerpt, build_language_prompt
from prosemill.functions.replies import parse_verdict, unwrap_output_tag
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.operators.ordering import latest_per_key


def with_prompts(
    documents_df: DataFrame,
    language: str = "Indonesian",
    excerpt_chars: int | None = EXCERPT_CHARS,
) -> DataFrame:
    """Add an ``excerpt`` of ``ocr_text``, a ``truncated`` flag and the ``prompt``."""
    return documents_df.withColumn(
        "excerpt", excerpt(col("ocr_text"), excerpt_chars)
    ).withColumns(
        {
            "truncated": octet_length("excerpt") < octet_length("ocr_text"),
            "prompt": build_language_prompt(col("excerpt"), language),
        }
    )


def with_verdicts(replies_df: DataFrame) -> DataFrame:
    """Replace ``reply`` with the ``basis`` and ``is_relevant`` columns parsed from it."""
    other_columns = [column for column in replies_df.columns if column != "reply"]
    parsed_df = with_pushdown_barrier(
        replies_df, "_verdict", parse_verdict(col("reply"))
    )
    return parsed_df.select(*other_columns, "_verdict.*")


def parse_distinct_verdicts(replies_df: DataFrame) -> DataFrame:
    """Return one verdict per reply, parsing before deduplication to avoid shuffling reply text."""
    return with_verdicts(replies_df.select("reply_id", "pdf_path", "reply")).distinct()


def parse_unwrapped_verdicts(replies_df: DataFrame) -> DataFrame:
    """Parse each reply with its output tags removed. ``differs`` flags a changed verdict."""
    raw_verdicts_df = with_verdicts(
        replies_df.withColumn("payload", unwrap_output_tag(col("reply")))
    )
    payloads_df = raw_verdicts_df.select(
        "reply_id",
        "payload",
        col("is_relevant").alias("whole"),
        col("payload").alias("reply"),
    )
    verdict_differs = ~col("is_relevant").eqNullSafe(col("whole"))
    return (
        with_verdicts(payloads_df)
        .select("reply_id", "payload", "is_relevant", verdict_differs.alias("differs"))
        .distinct()
    )


def get_latest_verdicts(replies_df: DataFrame) -> DataFrame:
    """Return ``basis`` and ``is_relevant`` for each path's latest reply, even a failed call."""
    parsed_df = with_verdicts(
        replies_df.select("pdf_path", "replied_at", "reply_id", "reply")
    )
    latest_df = latest_per_key(parsed_df, "pdf_path", "replied_at", "reply_id")
    return latest_df.select("pdf_path", "basis", "is_relevant")


def find_unresolved_documents(
    documents_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Return documents with no reply, or whose latest reply is not a valid JSON verdict.

    Adds the number of ``attempts`` and the ``reason`` each document is unresolved.
    """
    history_df = (
        with_verdicts(replies_df.select("pdf_path", "replied_at", "reply_id", "reply"))
        .distinct()
        .groupBy("pdf_path")
        .agg(
            count("*").alias("attempts"),
            max_by("basis", struct("replied_at", "reply_id")).alias("reason"),
        )
    )
    return (
        documents_df.join(history_df, "pdf_path", "left")
        .fillna({"attempts": 0, "reason": "never_asked"})
        .filter(col("reason") != "json")
    )
