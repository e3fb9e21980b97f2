"""Cross-run and cross-manifest audits. Text columns are first reduced to lengths or hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from prosemill.functions.paths import normalize_manifest_path
from prosemill.functions.text import char_count
from prosemill.operators.manifests import (
    VERSION_COLUMNS,
    get_latest_records,
    has_markdown,
    has_path,
)
from prosemill.operators.ordering import with_previous_row
from prosemill.reports.totals import total
from prosemill.sources.scratch import checkpoint


def compute_subset_yield(
    filter_manifest: DataFrame, text_manifest: DataFrame
) -> DataFrame:
    """Count screened, relevant and converted documents per subset, with page and text totals."""
    documents_df = get_latest_records(
        filter_manifest, "subset_id", "page_count", "is_relevant"
    )
    text_length = char_count(col("extracted_meaningful_text")).alias("chars")
    conversions_df = get_latest_records(
        text_manifest.filter(has_markdown()), text_length
    ).select("pdf_path", "chars", lit(True).alias("has_markdown"))
    is_relevant = col("is_relevant")
    return (
        documents_df.join(conversions_df, "pdf_path", "left")
        .groupBy("subset_id")
        .agg(
            count("*").alias("documents"),
            count_if(is_relevant).alias("relevant"),
            total("page_count", where=is_relevant).alias("relevant_pages"),
            count_if(is_relevant & col("has_markdown")).alias("converted"),
            total("chars", where=is_relevant).alias("text_chars"),
        )
    )


def reconcile(filter_manifest: DataFrame, text_manifest: DataFrame) -> DataFrame:
    """Return each document's state, matching the two manifests on the normalized path.

    Relevant documents are ``done``, ``failed`` or ``missing``. Other screened documents are
    ``rejected``, or ``needless`` if conversion was attempted anyway. An ``orphan`` appears only in
    the text manifest.
    """
    normalized_path = normalize_manifest_path(col("pdf_path")).alias("clean_path")
    verdicts_df = filter_manifest.filter(has_path()).select(
        normalized_path, struct(*VERSION_COLUMNS, "is_relevant").alias("verdict")
    )
    conversions_df = text_manifest.filter(has_path()).select(
        normalized_path, has_markdown().alias("is_good")
    )
    documents_df = (
        verdicts_df.unionByName(conversions_df, allowMissingColumns=True)
        .groupBy("clean_path")
        .agg(
            count("verdict").alias("filter_rows"),
            count("is_good").alias("text_rows"),
            F.max("verdict")["is_relevant"].alias("wanted"),
            bool_or("is_good").alias("converted"),
        )
    )
    is_relevant = col("wanted")
    was_attempted = col("text_rows") > 0
    state = (
        when(col("filter_rows") == 0, "orphan")
        .when(is_relevant & col("converted"), "done")
        .when(is_relevant & was_attempted, "failed")
        .when(is_relevant, "missing")
        .when(was_attempted, "needless")
        .otherwise("rejected")
    )
    return documents_df.select(
        "clean_path", "filter_rows", "text_rows", state.alias("state")
    )


def find_verdict_changes(filter_manifest: DataFrame) -> DataFrame:
    """Return rows whose verdict differs from the path's previous row, flagging text changes."""
    versions_df = filter_manifest.filter(has_path()).select(
        "pdf_path",
        *VERSION_COLUMNS,
        "is_relevant",
        unhex(sha2("ocr_text", 256)).alias("digest"),
    )
    lagged_df = with_previous_row(
        checkpoint(versions_df), order=VERSION_COLUMNS, group=["pdf_path"]
    )
    verdict_changed = ~col("is_relevant").eqNullSafe(col("previous.is_relevant"))
    return lagged_df.filter(col("previous").isNotNull() & verdict_changed).select(
        "row_id",
        "pdf_path",
        "is_relevant",
        col("previous.row_id").alias("previous_row_id"),
        col("previous.is_relevant").alias("previous_verdict"),
        (~col("digest").eqNullSafe(col("previous.digest"))).alias("text_changed"),
    )
