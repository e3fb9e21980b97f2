"""Queries that load, merge, export, inspect and audit the filter and text manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.functions.paths import normalize_manifest_path, normalize_upload_path
from prosemill.operators.manifest_records import check_files
from prosemill.operators.ordering import sample_exactly
from prosemill.plans import (
    conversion,
    exports,
    final_corpus,
    inspecting,
    manifest_store,
)
from prosemill.reports import audits, inspection
from prosemill.reports.inspection import CORPUS_ROOT, KNOWN_ERROR_MESSAGE
from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.tables import read_documents, read_table

_ERROR_COLUMNS = ("row_id", "pdf_path", "extracted_meaningful_text")


def _read_filter_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filter_manifest")


def _read_text_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_manifest")


def _read_manifests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_filter_manifest(spark, data_dir), _read_text_manifest(spark, data_dir)


def load_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw manifest files into one typed table, quarantining malformed records."""
    raw_files_df = read_documents(spark, data_dir, "manifest_csv_files")
    result = manifest_store.load_manifest_csv(
        spark, raw_files_df, new_scratch_path(spark, "loaded")
    )
    return result.rows.drop("record_number")


def check_manifest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed records per raw manifest file, and detect interrupted writes."""
    return check_files(read_documents(spark, data_dir, "manifest_csv_files"))


def inspect_manifest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values, verdicts, distinct paths and error rows per raw manifest file."""
    raw_files_df = read_documents(spark, data_dir, "manifest_csv_files")
    output_path = new_scratch_path(spark, "inspected")
    return inspecting.inspect_manifest_csv(spark, raw_files_df, output_path).rows


def build_indonesian_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export relevant documents as continuous text without English, with reasons for exclusions."""
    return final_corpus.build_corpus(
        spark,
        read_documents(spark, data_dir, "text_manifest"),
        _read_filter_manifest(spark, data_dir),
        new_scratch_path(spark, "final-corpus"),
    ).rows


def merge_filter_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and write the manifests of all subsets and reruns, keeping the latest row per path."""
    manifest_df = _read_filter_manifest(spark, data_dir)
    output_path = new_scratch_path(spark, "merged")
    return manifest_store.merge_filter_manifests(
        spark, manifest_df, output_path
    ).rows.select(
        "pdf_path",
        "row_id",
        "subset_id",
        "written_at",
        "page_count",
        "is_relevant",
        "ocr_text",
    )


def reclean_text_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reapply the current Markdown cleaning rules to the text manifest and write the result."""
    manifest_df = read_documents(spark, data_dir, "text_manifest")
    result = conversion.reclean_text_manifest(
        spark, manifest_df, new_scratch_path(spark, "recleaned")
    )
    return result.rows.select(
        "row_id", "pdf_path", "extracted_meaningful_text", "changed"
    )


def export_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text manifest's paths and texts as the training CSV, and read it back."""
    manifest_df = _read_text_manifest(spark, data_dir)
    output_path = new_scratch_path(spark, "export")
    return exports.export_training_text(spark, manifest_df, output_path).rows


def sample_relevant_for_ocr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random sample of five relevant rows as the input for a trial conversion."""
    manifest_df = _read_filter_manifest(spark, data_dir).drop("subset_id", "written_at")
    return exports.sample_relevant_for_ocr(
        spark, manifest_df, new_scratch_path(spark, "ocr-trial")
    ).rows


def sample_error_rows(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``size`` random rows whose text mentions an error, for manual review."""
    errors_df = inspection.error_rows(_read_text_manifest(spark, data_dir)).select(
        *_ERROR_COLUMNS
    )
    return sample_exactly(errors_df, size, "row_id", seed)


def triage_text_errors(
    spark: SparkSession,
    data_dir: str,
    known_message: str = KNOWN_ERROR_MESSAGE,
    expected_root: str = CORPUS_ROOT,
) -> DataFrame:
    """Categorize rows that mention an error as known failures, unexpected paths or unknown."""
    manifest_df = _read_text_manifest(spark, data_dir)
    triaged_df = inspection.triage_errors(manifest_df, known_message, expected_root)
    return triaged_df.select(*_ERROR_COLUMNS, "category")


def clean_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each manifest path into a local path and an upload source path."""
    path = col("pdf_path")
    return _read_filter_manifest(spark, data_dir).select(
        "row_id",
        path,
        normalize_manifest_path(path).alias("clean_path"),
        normalize_upload_path(path).alias("upload_path"),
    )


def rebase_distinct_paths(
    spark: SparkSession, data_dir: str, folder: str = f"{CORPUS_ROOT}/subsets/subset_2"
) -> DataFrame:
    """Rebase the manifest's distinct paths onto ``folder``, where the files have moved."""
    return inspection.rebase_paths(_read_filter_manifest(spark, data_dir), folder)


def relevance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filter manifest's rows per verdict."""
    return inspection.count_verdicts(_read_filter_manifest(spark, data_dir))


def count_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct paths to detect documents processed more than once."""
    return inspection.distinct_path_count(_read_filter_manifest(spark, data_dir))


def approx_distinct_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct path counts, per subset and overall."""
    return inspection.estimate_distinct_paths(_read_filter_manifest(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document size quantiles per verdict, to choose page limits and budget for OCR."""
    return inspection.estimate_size_quantiles(_read_filter_manifest(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-null count of every column in both manifests."""
    filter_profile_df = inspection.profile_columns(
        _read_filter_manifest(spark, data_dir), "filter_manifest"
    )
    return filter_profile_df.union(
        inspection.profile_columns(
            _read_text_manifest(spark, data_dir), "text_manifest"
        )
    )


def lookup_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each text manifest path in the filter manifest and return its text, if found."""
    return inspection.look_up_paths(*_read_manifests(spark, data_dir))


def preview_rows(
    spark: SparkSession, data_dir: str, offset: int = 0, count: int = 5
) -> DataFrame:
    """Return ``count`` filter manifest rows starting at ``offset``, with truncated text."""
    return inspection.preview(_read_filter_manifest(spark, data_dir), offset, count)


def subset_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count classified, relevant and converted documents and extracted characters per subset."""
    return audits.compute_subset_yield(*_read_manifests(spark, data_dir))


def reconcile_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the manifests on normalized path to find missing, failed and unnecessary conversions."""
    return audits.reconcile(*_read_manifests(spark, data_dir))


def verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents whose verdict changed between consecutive filter runs."""
    return audits.find_verdict_changes(_read_filter_manifest(spark, data_dir))
