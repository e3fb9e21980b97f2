"""Jobs that build the text manifest from relevant documents and keep it up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    now,
    when,
)

from prosemill.functions.markup import MARKDOWN_RULES, Rule
from prosemill.operators import manifests
from prosemill.operators.ocr_jobs import OUTCOMES_WITH_TEXT
from prosemill.plans.identity import fingerprint_rows
from prosemill.plans.results import JobResult, finalize_job, get_or_store_metadata
from prosemill.schemas import (
    FILTER_MANIFEST_CSV_SCHEMA,
    TABLE_SCHEMAS,
    TEXT_MANIFEST_CSV_SCHEMA,
    column_names,
)
from prosemill.services.ocr import Converter
from prosemill.sources.csv_files import write_csv
from prosemill.sources.manifests import Manifest, open_manifest
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable, UpsertedTable


def converted_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table holding every relevant row of a conversion run and its outcome."""
    schema = f"row_id bigint, outcome string, {TEXT_MANIFEST_CSV_SCHEMA}"
    return StoredTable(spark, join_path(output, "converted"), schema)


def text_manifest_table(
    spark: SparkSession, output: str, note: str | None = None
) -> UpsertedTable:
    """Return the text manifest table.

    ``note`` is the DDL for an optional audit column recording what a job did to each row.
    """
    schema = ", ".join(filter(None, (TABLE_SCHEMAS["text_manifest"], note)))
    return UpsertedTable(
        spark, join_path(output, "text_manifest"), schema, key="pdf_path"
    )


def _resolve_text_manifest(
    spark: SparkSession, output: str, source: str | DataFrame
) -> Manifest:
    """Return ``source`` on the first run and the stored manifest on later runs.

    Raises ``ValueError`` if ``source`` matches neither the stored manifest nor its original input.
    """

    def fingerprint_manifest(df: DataFrame) -> str:
        return fingerprint_rows(
            df.select("pdf_path", "page_count", "md_extraction_result")
        )

    source_manifest = open_manifest(spark, source, TEXT_MANIFEST_CSV_SCHEMA, output)
    table = text_manifest_table(spark, output)
    source_fingerprint = fingerprint_manifest(source_manifest.rows)
    origin_fingerprint = get_or_store_metadata(
        spark,
        output,
        "text_manifest_origin",
        source_fingerprint,
        anew=not table.commits(),
    )
    if not table.commits():
        return source_manifest
    current_df = table.latest()
    if (
        source_fingerprint != origin_fingerprint
        and source_fingerprint != fingerprint_manifest(current_df)
    ):
        raise ValueError(f"{output} continues another text manifest; use a new folder")
    return source_manifest._replace(rows=current_df)


def build_text_manifest(
    spark: SparkSession,
    manifest: str | DataFrame,
    output: str,
    converter: Converter,
    rules: Sequence[Rule] = MARKDOWN_RULES,
) -> JobResult:
    """Convert and clean a filter manifest's relevant rows, and write ``text_manifest.csv``.

    A failed or unfinished conversion keeps its row, and ``outcome`` says what happened.
    """
    input_manifest = open_manifest(spark, manifest, FILTER_MANIFEST_CSV_SCHEMA, output)
    relevant_df = input_manifest.rows.filter("is_relevant")
    cleaned_df = manifests.with_clean_text(
        converter.convert(relevant_df.drop("ocr_text")), rules
    )
    if "row_id" not in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn("row_id", monotonically_increasing_id())
    result_df = converted_table(spark, output).commit(cleaned_df)
    write_csv(
        result_df.select(*column_names(TEXT_MANIFEST_CSV_SCHEMA)),
        join_path(output, "text_manifest.csv"),
    )
    counts_df = result_df.agg(
        count_if(col("outcome") == "converted").alias("converted"),
        count_if(col("outcome").isin(*OUTCOMES_WITH_TEXT)).alias("cleaned"),
        count("*").alias("written"),
    )
    return finalize_job(
        "convert",
        output,
        result_df,
        **counts_df.first().asDict(),
        **input_manifest.losses,
    )


def resume_text_manifest(
    spark: SparkSession,
    text_manifest: str | DataFrame,
    filter_manifest: str | DataFrame,
    output: str,
    converter: Converter,
    rules: Sequence[Rule] = MARKDOWN_RULES,
) -> JobResult:
    """Convert the relevant documents that have no Markdown yet, and store one row per path.

    ``text_manifest`` seeds the first run. Later runs continue from the stored table, upsert only
    the rows they convert, and reject a different manifest. Each row's ``action`` is ``kept``,
    ``added``, ``retried`` or ``left`` (a failed conversion that does not need a retry).
    """
    stored_df, bad_records = _resolve_text_manifest(spark, output, text_manifest)
    quarantine_table = StoredTable(
        spark, join_path(output, "quarantine"), TABLE_SCHEMAS["text_manifest"]
    )
    quarantine_table.commit(
        quarantine_table.unseen(stored_df.filter(~manifests.has_path()), "row_id")
    )

    max_row_id = stored_df.agg(coalesce(F.max("row_id"), lit(0))).scalar()
    row_id = max_row_id + 1 + monotonically_increasing_id()
    input_manifest = open_manifest(
        spark, filter_manifest, FILTER_MANIFEST_CSV_SCHEMA, output
    )
    missing_df = checkpoint(
        manifests.find_missing_conversions(input_manifest.rows, stored_df)
    )
    converted_df = manifests.with_clean_text(converter.convert(missing_df), rules)
    updates_df = converted_df.withColumns({"row_id": row_id, "written_at": now()})

    table = text_manifest_table(spark, output, "action string")
    action = when(manifests.has_markdown(), "kept").otherwise("left")
    existing_df = stored_df.withColumn("action", action)
    if table.commits() and manifests.has_unique_paths(stored_df):
        result_df = manifests.upsert(existing_df, table.upsert(updates_df))
    else:
        deduplicated_df = manifests.select_best_conversions(existing_df)
        result_df = table.replace(
            manifests.upsert(
                deduplicated_df,
                updates_df.select(*deduplicated_df.columns),
                paths=missing_df,
            )
        )
    loss_counts = Manifest(result_df, bad_records + input_manifest.bad_records).losses
    action_counts = dict(result_df.groupBy("action").count().collect())
    return finalize_job("resume", output, result_df, **action_counts, **loss_counts)


def reclean_text_manifest(
    spark: SparkSession,
    text_manifest: str | DataFrame,
    output: str,
    rules: Sequence[Rule] = MARKDOWN_RULES,
) -> JobResult:
    """Apply the current rules to existing Markdown and store the new version, with no OCR cost.

    ``text_manifest`` seeds the first run. Later runs continue from the stored table and reject a
    different manifest.
    """
    current_manifest = _resolve_text_manifest(spark, output, text_manifest)
    table = text_manifest_table(spark, output, "changed boolean")
    result_df = table.replace(manifests.reclean(current_manifest.rows, rules))
    counts_df = result_df.agg(
        count("*").alias("written"), count_if("changed").alias("changed")
    )
    return finalize_job(
        "reclean",
        output,
        result_df,
        **counts_df.first().asDict(),
        **current_manifest.losses,
    )
