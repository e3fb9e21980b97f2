"""Deduplication, upserts and recleaning for the filter and text manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, struct, when

from prosemill.functions.markup import MARKDOWN_RULES, Rule, apply_rules
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.ordering import latest_per_key

# These columns order the versions of a path; the latest row supersedes earlier ones.
VERSION_COLUMNS = ("written_at", "row_id")


def has_path() -> Column:
    """Return whether a manifest row has a non-null ``pdf_path``."""
    return col("pdf_path").isNotNull()


def has_markdown() -> Column:
    """Return whether a text manifest row holds Markdown rather than an error message or null."""
    result = col("md_extraction_result")
    return result.isNotNull() & ~result.startswith("Error")


def has_unique_paths(manifest: DataFrame) -> bool:
    """Return whether every row has a unique, non-null path."""
    return manifest.agg(count("*") == count_distinct("pdf_path")).first()[0]


def get_latest_records(manifest: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest row for each path. Pass ``columns`` to avoid shuffling the text."""
    if columns:
        manifest = manifest.select("pdf_path", *VERSION_COLUMNS, *columns)
    return latest_per_key(manifest.filter(has_path()), "pdf_path", *VERSION_COLUMNS)


def select_best_conversions(text_manifest: DataFrame) -> DataFrame:
    """Return each path's latest row with Markdown, falling back to its latest row."""
    return latest_per_key(
        text_manifest.filter(has_path()), "pdf_path", has_markdown(), *VERSION_COLUMNS
    )


def filter_newer_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each path's latest incoming row, unless the stored row is at least as recent."""
    stored_versions = stored.select(
        "pdf_path", struct(*VERSION_COLUMNS).alias("_stored")
    )
    is_newer = col("_stored").isNull() | (struct(*VERSION_COLUMNS) > col("_stored"))
    return (
        get_latest_records(incoming)
        .join(stored_versions, "pdf_path", "left")
        .filter(is_newer)
        .drop("_stored")
    )


def upsert(
    stored: DataFrame, updates: DataFrame, paths: DataFrame | None = None
) -> DataFrame:
    """Upsert ``updates`` into ``stored``, keyed on ``pdf_path``.

    Pass the updated ``paths`` if they are already known, to avoid computing ``updates`` twice.
    """
    updated_paths = broadcast_if_small(updates if paths is None else paths, "pdf_path")
    return stored.join(updated_paths, "pdf_path", "left_anti").unionByName(updates)


def find_missing_conversions(
    filter_manifest: DataFrame, text_manifest: DataFrame
) -> DataFrame:
    """Find relevant documents without Markdown. ``action`` is ``retried`` or, if new, ``added``."""
    latest = get_latest_records(
        filter_manifest, "subset_id", "page_count", "is_relevant"
    )
    attempts = text_manifest.groupBy("pdf_path").agg(
        bool_or(has_markdown()).alias("done")
    )
    action = when(col("done").isNull(), "added").otherwise("retried")
    return (
        latest.filter("is_relevant")
        .join(attempts, "pdf_path", "left")
        .filter(~col("done").eqNullSafe(True))
        .select("pdf_path", "subset_id", "page_count", action.alias("action"))
    )


def with_clean_text(
    converted: DataFrame, rules: Sequence[Rule] = MARKDOWN_RULES
) -> DataFrame:
    """Set ``extracted_meaningful_text`` to the cleaned ``md_extraction_result``."""
    cleaned = apply_rules(col("md_extraction_result"), rules)
    return converted.withColumn("extracted_meaningful_text", cleaned)


def reclean(
    text_manifest: DataFrame, rules: Sequence[Rule] = MARKDOWN_RULES
) -> DataFrame:
    """Reapply the cleaning rules to each row's Markdown and add a ``changed`` flag."""
    old_text = col("extracted_meaningful_text")
    new_text = col("_fresh")
    cleaned = when(has_markdown(), apply_rules(col("md_extraction_result"), rules))
    return (
        text_manifest.withColumn("_fresh", cleaned.otherwise(old_text))
        .withColumns(
            {
                "changed": ~new_text.eqNullSafe(old_text),
                "extracted_meaningful_text": new_text,
            }
        )
        .drop("_fresh")
    )
