"""Copy PDFs from the collated folder into numbered subsets or a small trial sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from prosemill.functions.paths import file_name
from prosemill.operators.documents import filter_pdf_files
from prosemill.operators.ordering import sample_exactly
from prosemill.operators.subsets import SUBSET_SIZE, assign_subsets, subset_name
from prosemill.plans.copy_log import CopyLog
from prosemill.plans.results import JobResult, finalize_job, pin_settings
from prosemill.session import limit_arrow_batch_size
from prosemill.sources.file_sink import WRITE_RESULT_SCHEMA, stage_files, write_files
from prosemill.sources.folder_scan import open_files, with_content
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import METADATA_FOLDER, join_path
from prosemill.sources.stored_table import StoredTable

_ASSIGNMENT_SCHEMA = "position bigint, subset_id bigint"


def subset_relative_path(name: Column) -> Column:
    """Build a file's path relative to the destination from its name and ``subset_id``."""
    return concat(subset_name(col("subset_id")), lit("/"), name)


def split_into_subsets(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    subset_size: int = SUBSET_SIZE,
) -> JobResult:
    """Copy a folder's PDFs into ``subset_1``, ``subset_2``, ... in path order.

    Subset assignments are committed before copying and never change. A rerun completes pending
    copies and appends new files, so no file ends up in two subsets.
    """
    files = filter_pdf_files(open_files(spark, source))
    assignments_folder = join_path(destination, METADATA_FOLDER, "places")
    assignments_table = StoredTable(
        spark, assignments_folder, f"path string, {_ASSIGNMENT_SCHEMA}", narrow=True
    )
    new_files = assignments_table.unseen(files.select("path"), "path")
    assigned_count = (
        assignments_table.read().count() if assignments_table.commits() else 0
    )
    new_assignments = assign_subsets(
        new_files, subset_size, first_position=assigned_count
    )
    pin_settings(spark, destination, subset_size=subset_size)
    assignments_table.commit(new_assignments)

    copy_log = CopyLog(spark, destination, _ASSIGNMENT_SCHEMA)
    pending_df, already_copied_df = copy_log.divide(files)
    with limit_arrow_batch_size(pending_df.sparkSession):
        staged_df = checkpoint(stage_files(pending_df, destination)).join(
            assignments_table.read(), "path"
        )
    result_df = copy_log.place(
        staged_df, subset_relative_path(file_name(col("path")))
    ).unionByName(already_copied_df)

    file_count, set_aside_count, max_subset_id = result_df.agg(
        count("*"), count_if("set_aside"), F.max("subset_id")
    ).first()
    folders = [
        join_path(destination, f"subset_{index + 1}")
        for index in range(max_subset_id or 0)
    ]
    return finalize_job(
        "split",
        destination,
        result_df,
        files=file_count,
        set_aside=set_aside_count,
        subsets=folders,
    )


def copy_trial_sample(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    size: int = 25,
    seed: int = 0,
) -> JobResult:
    """Copy ``size`` random PDFs, keeping their file names, for a cheap trial run of the filter."""
    files = filter_pdf_files(open_files(spark, source), any_case=False)
    sample_df = sample_exactly(files, size, "path", seed)
    name = file_name(col("path"))
    receipts = write_files(
        with_content(sample_df), destination, name, col("modified_at")
    )
    receipts_table = StoredTable(
        spark,
        join_path(destination, METADATA_FOLDER, "drawn"),
        f"path string, {WRITE_RESULT_SCHEMA}",
    )
    with limit_arrow_batch_size(receipts.sparkSession):
        result_df = receipts_table.commit(receipts)
    return finalize_job("sample", destination, result_df, files=result_df.count())
