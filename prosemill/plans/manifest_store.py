"""Load and merge filter manifests from multiple runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from prosemill.operators import manifests
from prosemill.operators.manifest_records import (
    BAD_RECORD_KINDS,
    RECORDS_SCHEMA,
    parse_records,
)
from prosemill.plans.results import JobResult, finalize_job
from prosemill.schemas import FILTER_MANIFEST_CSV_SCHEMA, TABLE_SCHEMAS, column_names
from prosemill.sources.manifests import list_csv_files, open_manifest
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable, UpsertedTable


def _records_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, join_path(output, "records"), RECORDS_SCHEMA)


def load_manifest_csv(
    spark: SparkSession, source: str | DataFrame, output: str
) -> JobResult:
    """Incrementally load a folder's ``*.csv`` files, or a DataFrame of ``path`` and ``body``.

    Files that are already loaded are skipped. Valid records, bad records and the list of loaded
    files are partitions of a single commit, so they stay consistent if the job is interrupted. The
    result rows are the valid records from all loads so far.
    """
    if not isinstance(source, DataFrame):
        source = list_csv_files(spark, source)
    table = _records_table(spark, output)
    kind = col("kind")
    loaded_files = (
        table.read().filter(kind == "header").select(col("source_file").alias("path"))
    )
    new_files = source.join(loaded_files, "path", "left_anti")
    records = table.commit(parse_records(new_files), partition_by="kind")
    counts = records.agg(
        count_if(kind == "header").alias("files"),
        count_if(kind == "good").alias("loaded"),
        count_if(kind.isin(*BAD_RECORD_KINDS)).alias("quarantined"),
    )
    valid_df = table.read().filter(kind == "good")
    result_df = valid_df.select(
        "source_file", "record_number", *column_names(FILTER_MANIFEST_CSV_SCHEMA)
    )
    return finalize_job("load", output, result_df, **counts.first().asDict())


def read_quarantined_records(spark: SparkSession, output: str) -> DataFrame:
    """Return all loads' bad records with source file, record number, ``reason`` and raw text."""
    quarantined_df = (
        _records_table(spark, output).read().filter(col("kind").isin(*BAD_RECORD_KINDS))
    )
    return quarantined_df.select(
        "source_file", "record_number", col("kind").alias("reason"), "raw_record"
    )


def current_manifest_table(spark: SparkSession, output: str) -> UpsertedTable:
    """Return the stored manifest table, which has one row per path."""
    folder = join_path(output, "filter_manifest")
    return UpsertedTable(
        spark, folder, TABLE_SCHEMAS["filter_manifest"], key="pdf_path"
    )


def merge_filter_manifests(
    spark: SparkSession, source: str | DataFrame, output: str
) -> JobResult:
    """Upsert manifest rows into the stored manifest; rows without a path go to ``quarantine``.

    The latest row for a path replaces the entire stored row, so merges are idempotent and
    order-independent. Stored text is not used to determine the latest rows, and only new or newer
    rows are written.
    """
    incoming_df, bad_record_count = open_manifest(
        spark, source, FILTER_MANIFEST_CSV_SCHEMA, output
    )
    quarantine = StoredTable(
        spark, join_path(output, "quarantine"), TABLE_SCHEMAS["filter_manifest"]
    )
    missing_path_df = quarantine.commit(
        quarantine.unseen(incoming_df.filter(~manifests.has_path()), "row_id")
    )

    table = current_manifest_table(spark, output)
    updates = table.upsert(manifests.filter_newer_records(incoming_df, table.latest()))
    report = {
        "upserted": updates.count(),
        "quarantined": missing_path_df.count() + bad_record_count,
    }
    return finalize_job("merge", output, table.latest(), **report)
