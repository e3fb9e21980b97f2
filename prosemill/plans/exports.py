"""CSV exports from the manifests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from prosemill.operators.ordering import sample_exactly
from prosemill.plans.results import JobResult, finalize_job
from prosemill.schemas import (
    FILTER_MANIFEST_CSV_SCHEMA,
    TEXT_MANIFEST_CSV_SCHEMA,
    TRAINING_CSV_SCHEMA,
    column_names,
)
from prosemill.sources.csv_files import read_csv, write_csv
from prosemill.sources.manifests import open_manifest
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import join_path, escape_glob

TRAINING_COLUMNS = tuple(column_names(TRAINING_CSV_SCHEMA))


def export_training_text(
    spark: SparkSession,
    manifest: str | DataFrame,
    output: str,
    columns: Sequence[str] = TRAINING_COLUMNS,
) -> JobResult:
    """Write columns of a text manifest, unfiltered, as ``training.csv``. The rows read it back."""
    input_manifest = open_manifest(spark, manifest, TEXT_MANIFEST_CSV_SCHEMA, output)
    selected_df = input_manifest.rows.select(*columns)
    csv_path = join_path(output, "training.csv")
    written_count = write_csv(selected_df, csv_path)
    exported_df = read_csv(spark, escape_glob(csv_path), selected_df.schema)
    return finalize_job(
        "export", output, exported_df, written=written_count, **input_manifest.losses
    )


def sample_relevant_for_ocr(
    spark: SparkSession,
    manifest: str | DataFrame,
    output: str,
    size: int = 5,
    seed: int = 0,
) -> JobResult:
    """Write a few random relevant rows as ``filter_manifest.csv``, for a trial conversion."""
    input_manifest = open_manifest(spark, manifest, FILTER_MANIFEST_CSV_SCHEMA, output)
    sample_df = checkpoint(
        sample_exactly(input_manifest.rows.filter("is_relevant"), size, "row_id", seed)
    )
    sample_manifest_df = sample_df.select(*column_names(FILTER_MANIFEST_CSV_SCHEMA))
    written_count = write_csv(
        sample_manifest_df, join_path(output, "filter_manifest.csv")
    )
    return finalize_job(
        "sample", output, sample_df, written=written_count, **input_manifest.losses
    )
