"""Run the streaming jobs by replaying stored tables of any size as a few micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.plans.collate import CollatedFolder
from prosemill.queries.recorded import build_replay_screening
from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.storage import join_path
from prosemill.sources.tables import read_table
from prosemill.streaming import files, monitors, texts
from prosemill.streaming.runtime import build_backfill_options, replay_as_stream

NUM_MICRO_BATCHES = 3


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return replay_as_stream(
        df, table_name, join_path(output_dir, "replay", table_name), NUM_MICRO_BATCHES
    )


def stream_collate_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collate scraped files as they arrive, keeping file names unique across micro-batches."""
    output_dir = new_scratch_path(spark, "stream-collated")
    destination = join_path(output_dir, "journals")
    scraped_stream = _replay_as_stream(spark, data_dir, "scraped_files", output_dir)
    catalog_df = read_table(spark, data_dir, "collated_files")
    files.start_collation(scraped_stream, destination, catalog_df).awaitTermination()
    copied_df = (
        CollatedFolder(spark, destination).log.copied().filter(~col("set_aside"))
    )
    return copied_df.select(
        col("path").alias("source_path"), "dest_name", "content_sha256"
    )


def stream_filter_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the filter manifest as PDFs arrive in the collated folder."""
    output_dir = new_scratch_path(spark, "stream-filtered")
    collated_stream = _replay_as_stream(spark, data_dir, "collated_files", output_dir)
    screening = build_replay_screening(spark, data_dir, reused=True)
    files.start_filtering(collated_stream, output_dir, screening).awaitTermination()
    return files.read_filter_manifest(spark, output_dir)


def stream_clean_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean Markdown downloads as they arrive and quarantine failed downloads."""
    output_dir = new_scratch_path(spark, "stream-cleaned")
    downloads_stream = _replay_as_stream(spark, data_dir, "markdown_files", output_dir)
    texts.start_cleaning(downloads_stream, output_dir).awaitTermination()
    return texts.get_clean_text_table(spark, output_dir).read()


def stream_converted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the submission and download streams, emitting a PDF's clean text once both arrive."""
    output_dir = new_scratch_path(spark, "stream-converted")
    submissions_stream = _replay_as_stream(
        spark, data_dir, "ocr_submissions", output_dir
    )
    downloads_stream = _replay_as_stream(spark, data_dir, "markdown_files", output_dir)
    options = build_backfill_options(spark, data_dir, "ocr_submissions")
    texts.start_download_join(
        submissions_stream, downloads_stream, output_dir, options=options
    ).awaitTermination()
    return texts.get_converted_text_table(spark, output_dir).read()


def stream_ocr_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each OCR job's status from the poll stream and flag overdue jobs."""
    output_dir = new_scratch_path(spark, "stream-jobs")
    polls_stream = _replay_as_stream(spark, data_dir, "ocr_polls", output_dir)
    options = build_backfill_options(spark, data_dir, "ocr_polls")
    monitors.start_job_tracking(polls_stream, output_dir, options).awaitTermination()
    return monitors.read_job_status(spark, output_dir)


def stream_hourly_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdicts, failed calls and malformed replies per hour while the filter runs."""
    output_dir = new_scratch_path(spark, "stream-verdicts")
    replies_stream = _replay_as_stream(spark, data_dir, "model_replies", output_dir)
    options = build_backfill_options(spark, data_dir, "model_replies")
    monitors.start_verdict_counting(
        replies_stream, output_dir, options=options
    ).awaitTermination()
    return monitors.read_hourly_verdicts(spark, output_dir)
