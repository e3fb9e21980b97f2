"""Inspect the manifest CSV files produced by a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from prosemill.operators.manifest_records import parse_records
from prosemill.plans.exports import sample_relevant_for_ocr
from prosemill.plans.results import JobResult, finalize_job
from prosemill.reports import inspection
from prosemill.reports.totals import total
from prosemill.schemas import FILTER_MANIFEST_CSV_SCHEMA, column_names
from prosemill.sources.csv_files import write_csv
from prosemill.sources.manifests import list_csv_files, detect_manifest_schema
from prosemill.sources.scratch import checkpoint, materialize
from prosemill.sources.storage import join_path


def inspect_manifest_csv(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    schema: str | None = None,
    path: str | None = None,
    trial: bool = False,
    known_message: str = inspection.KNOWN_ERROR_MESSAGE,
    expected_root: str = inspection.CORPUS_ROOT,
) -> JobResult:
    """Summarize and triage a CSV file, a folder of CSVs, or a DataFrame of ``path`` and ``body``.

    The result rows and ``files.csv`` contain per-file counts, and the report contains the totals.
    Records that mention an error go to ``errors.csv`` with their category. If ``schema`` is omitted,
    it is detected from the header for files and defaults to the filter manifest for DataFrames.

    If ``path`` is given, ``lookup.csv`` lists each file's first text for that path, or marks it as
    not found. If ``trial`` is set, five random relevant records are written to
    ``trial/filter_manifest.csv``.
    """
    if not isinstance(source, DataFrame):
        source = list_csv_files(spark, source)
        schema = schema or detect_manifest_schema(source)
    schema = schema or FILTER_MANIFEST_CSV_SCHEMA
    if trial and schema != FILTER_MANIFEST_CSV_SCHEMA:
        raise ValueError(
            "only a filter manifest has relevant rows to draw a trial from"
        )
    text_column = column_names(schema)[-1]
    records = materialize(parse_records(source, schema).drop("raw_record"), "inspected")
    valid_df = records.filter(col("kind") == "good")

    summary_df = checkpoint(inspection.summarize_records_by_file(records, text_column))
    additive_columns = [
        name for name in summary_df.columns if name not in ("path", "distinct_paths")
    ]
    report = {"files": write_csv(summary_df, join_path(output, "files.csv"))}
    report |= (
        summary_df.agg(*(total(name).alias(name) for name in additive_columns))
        .first()
        .asDict()
    )
    errors = inspection.triage_errors(
        valid_df, known_message, expected_root, text_column
    )
    error_report_df = errors.select(
        "source_file", "record_number", "pdf_path", "category", text_column
    )
    write_csv(error_report_df, join_path(output, "errors.csv"))

    if path is not None:
        lookup_df = checkpoint(
            inspection.get_first_text_per_file(records, path, text_column)
        )
        write_csv(lookup_df, join_path(output, "lookup.csv"))
        report["files_with_path"] = lookup_df.filter("found").count()
    if trial:
        keyed_df = valid_df.withColumn(
            "row_id", xxhash64("source_file", "record_number")
        )
        sample_result = sample_relevant_for_ocr(
            spark, keyed_df, join_path(output, "trial")
        )
        report["trial_rows"] = sample_result.report["written"]
    return finalize_job("inspect", output, summary_df, **report)
