"""Queries for OCR conversion, OCR log reports and end-to-end training text pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prosemill.operators import ocr_jobs
from prosemill.plans import conversion, end_to_end
from prosemill.queries.recorded import build_replay_ocr, build_replay_screening
from prosemill.reports import filtering, ocr
from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.tables import read_documents, read_table

_TEXT_COLUMNS = ("md_extraction_result", "extracted_meaningful_text")


def resolve_ocr_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each submitted PDF to its Markdown output or error message."""
    logs = build_replay_ocr(spark, data_dir)
    return ocr_jobs.resolve_jobs(logs.submissions, logs.polls, logs.downloads)


def build_text_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and clean the relevant manifest rows, and write the text manifest."""
    return conversion.build_text_manifest(
        spark,
        read_table(spark, data_dir, "filter_manifest"),
        new_scratch_path(spark, "converted"),
        build_replay_ocr(spark, data_dir),
    ).rows.select("row_id", "pdf_path", "page_count", "outcome", *_TEXT_COLUMNS)


def resume_text_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted text manifest, converting only missing or failed documents."""
    return conversion.resume_text_manifest(
        spark,
        read_table(spark, data_dir, "text_manifest"),
        read_table(spark, data_dir, "filter_manifest"),
        new_scratch_path(spark, "resumed"),
        build_replay_ocr(spark, data_dir),
    ).rows.select("pdf_path", "action", "page_count", *_TEXT_COLUMNS)


def folder_to_training_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, convert, clean and export the collated PDFs in one restartable job."""
    return end_to_end.folder_to_training_text(
        spark,
        read_documents(spark, data_dir, "collated_files"),
        new_scratch_path(spark, "corpus"),
        build_replay_screening(spark, data_dir),
        build_replay_ocr(spark, data_dir),
    ).rows.select("pdf_path", "page_count", "extracted_meaningful_text")


def scrape_to_training_text_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw scraped files to clean text in one job, without calling external services."""
    return end_to_end.scrape_to_training_text_offline(
        spark,
        read_documents(spark, data_dir, "scraped_files"),
        new_scratch_path(spark, "offline"),
    ).rows.drop("pdf_path")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collated files remaining after each stage of the training text pipeline."""
    return filtering.compute_stage_funnel(
        read_documents(spark, data_dir, "collated_files"),
        build_replay_screening(spark, data_dir),
        build_replay_ocr(spark, data_dir),
    )


def ocr_job_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each OCR job's wait time and polling activity, to identify stuck jobs."""
    logs = build_replay_ocr(spark, data_dir)
    return ocr.compute_job_timings(logs.submissions, logs.polls)


def ocr_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OCR requests, outcomes and pages by day, including pages billed twice."""
    logs = build_replay_ocr(spark, data_dir)
    return ocr.compute_daily_usage(logs.submissions, logs.polls)


def ocr_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent OCR jobs, to set the concurrency limit."""
    logs = build_replay_ocr(spark, data_dir)
    return ocr.compute_peak_concurrency(logs.submissions, logs.polls)


def fit_ocr_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of OCR wait time on page count, to set polling timeouts."""
    logs = build_replay_ocr(spark, data_dir)
    return ocr.fit_wait_time_regression(logs.submissions, logs.polls)
