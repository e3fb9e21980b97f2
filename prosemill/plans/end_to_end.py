"""End-to-end pipelines from PDFs to training text.

A restart skips completed stages. A run is rejected if its files, decoder, judge or rules differ
from those originally used for the same output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.functions.language import StopWordRule
from prosemill.functions.markup import MARKDOWN_RULES, Rule, apply_rules
from prosemill.functions.paths import is_pdf
from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators.documents import PageBounds, filter_pdf_files
from prosemill.operators.naming import assign_unique_names
from prosemill.operators.screening import (
    SCREENED_SCHEMA,
    Screening,
    to_filter_manifest,
    summarize_screening,
)
from prosemill.operators.subsets import SUBSET_SIZE, assign_subsets
from prosemill.plans.collate import check_and_stage
from prosemill.plans.conversion import build_text_manifest, converted_table
from prosemill.plans.exports import TRAINING_COLUMNS
from prosemill.plans.filtering import build_filter_manifest, screened_table
from prosemill.plans.identity import fingerprint_listing, fingerprint_setting
from prosemill.plans.results import (
    JobResult,
    finalize_job,
    pin_settings,
    run_unfinished,
)
from prosemill.plans.split import subset_relative_path
from prosemill.schemas import TRAINING_CSV_SCHEMA
from prosemill.services.judges import StopWordJudge
from prosemill.services.ocr import Converter
from prosemill.session import limit_arrow_batch_size
from prosemill.sources.csv_files import write_csv
from prosemill.sources.file_sink import WRITE_RESULT_SCHEMA, commit_staged_files
from prosemill.sources.folder_scan import open_files
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable

_ASSIGNMENT_SCHEMA = "source_path string, dest_name string, subset_id bigint"


def folder_to_training_text(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    screening: Screening,
    converter: Converter,
    rules: Sequence[Rule] = MARKDOWN_RULES,
) -> JobResult:
    """Filter, convert, clean and export a folder of PDFs.

    Writes ``filter_manifest.csv``, ``text_manifest.csv`` and ``training.csv``. Relevant files that
    were not converted are excluded from the training data and listed with their outcome in
    ``not_converted.csv``.
    """
    files = open_files(spark, source)
    _pin_run_settings(files, output, screening, rules)
    is_converted = col("outcome") == "converted"

    def filter_files() -> JobResult:
        return build_filter_manifest(spark, files, output, screening)

    def convert() -> JobResult:
        manifest_df = to_filter_manifest(screened_table(spark, output).latest())
        return build_text_manifest(spark, manifest_df, output, converter, rules)

    def export() -> JobResult:
        relevant_df = converted_table(spark, output).latest()
        failed_df = relevant_df.filter(~is_converted).select(
            "pdf_path", "page_count", "outcome"
        )
        failed_count = write_csv(failed_df, join_path(output, "not_converted.csv"))
        training_df = relevant_df.filter(is_converted).select(*TRAINING_COLUMNS)
        written_count = write_csv(training_df, join_path(output, "training.csv"))
        return finalize_job(
            "export", output, training_df, written=written_count, set_aside=failed_count
        )

    reports = run_unfinished(
        spark, output, filter=filter_files, convert=convert, export=export
    )
    return JobResult(
        converted_table(spark, output).latest().filter(is_converted), reports
    )


def scrape_to_training_text_offline(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    subset_size: int = SUBSET_SIZE,
    bounds: PageBounds = PageBounds(),
    language: StopWordRule = StopWordRule(),
    decoder: Decoder = PLAIN_DECODER,
    rules: Sequence[Rule] = MARKDOWN_RULES,
) -> JobResult:
    """Build training text from the text layer of scraped PDFs, without external services.

    Names and subsets are assigned from paths alone, so each file is written only once and ends up
    in ``subsets/subset_<k>``. ``filter_manifest.csv`` and ``training.csv`` are partitioned by
    subset.
    """
    candidates_df = filter_pdf_files(open_files(spark, source, recursive=True))
    screening = Screening(StopWordJudge(language), bounds, decoder)
    _pin_run_settings(candidates_df, output, screening, rules, subset_size=subset_size)
    assignments_table = StoredTable(
        spark, join_path(output, "places"), _ASSIGNMENT_SCHEMA, narrow=True
    )
    copies_table = StoredTable(
        spark,
        join_path(output, "copies"),
        f"{_ASSIGNMENT_SCHEMA}, {WRITE_RESULT_SCHEMA}",
        narrow=True,
    )
    screening_table = StoredTable(
        spark, join_path(output, "screened"), f"{_ASSIGNMENT_SCHEMA}, {SCREENED_SCHEMA}"
    )
    texts_table = StoredTable(
        spark,
        join_path(output, "texts"),
        f"{_ASSIGNMENT_SCHEMA}, page_count int, {TRAINING_CSV_SCHEMA}",
    )

    def collate() -> JobResult:
        folder = join_path(output, "subsets")
        with limit_arrow_batch_size(candidates_df.sparkSession):
            validated_df = checkpoint(check_and_stage(candidates_df, folder, decoder))
        if not assignments_table.commits():
            assignments_table.commit(
                _assign_destinations(validated_df.filter("is_valid"), subset_size)
            )
        assigned_df = validated_df.join(
            assignments_table.latest(), col("path") == col("source_path")
        )
        copies_df = copies_table.commit(
            commit_staged_files(
                assigned_df, folder, subset_relative_path(col("dest_name"))
            )
        )
        status_counts = dict(validated_df.groupBy("status").count().collect())
        counts = {
            "found": sum(status_counts.values()),
            "copied": copies_df.filter("NOT set_aside").count(),
        }
        rejected_counts = {
            status: count
            for status, count in status_counts.items()
            if status != "valid"
        }
        return finalize_job(
            "collate", output, copies_df, **counts, rejected=rejected_counts
        )

    def filter_files() -> JobResult:
        copied_pdfs_df = copies_table.latest().filter(
            is_pdf(col("dest_name"), any_case=False)
        )
        files = copied_pdfs_df.withColumnsRenamed(
            {"stored_path": "path", "byte_count": "length"}
        )
        screened_df = screening_table.commit(screening.apply(files))
        manifest_df = to_filter_manifest(screened_df, "subset_id")
        write_csv(
            manifest_df,
            join_path(output, "filter_manifest.csv"),
            partition_by="subset_id",
        )
        return finalize_job(
            "filter",
            output,
            screened_df,
            **summarize_screening(screened_df).first().asDict(),
        )

    def export() -> JobResult:
        relevant_df = screening_table.latest().filter("is_relevant")
        cleaned_text = apply_rules(col("ocr_text"), rules)
        texts_df = texts_table.commit(
            relevant_df.withColumn("extracted_meaningful_text", cleaned_text)
        )
        training_df = texts_df.select(*TRAINING_COLUMNS, "subset_id")
        written_count = write_csv(
            training_df, join_path(output, "training.csv"), partition_by="subset_id"
        )
        return finalize_job("export", output, texts_df, written=written_count)

    reports = run_unfinished(
        spark, output, collate=collate, filter=filter_files, export=export
    )
    return JobResult(texts_table.latest(), reports)


def _pin_run_settings(
    files: DataFrame,
    output: str,
    screening: Screening,
    rules: Sequence[Rule],
    **settings: int,
) -> None:
    pin_settings(
        files.sparkSession,
        output,
        source=fingerprint_listing(files),
        decoder=fingerprint_setting(screening.decoder),
        judge=fingerprint_setting(screening.judge),
        rule_set=fingerprint_setting(tuple(rules)),
        **asdict(screening.bounds),
        **settings,
    )


def _assign_destinations(valid: DataFrame, subset_size: int) -> DataFrame:
    """Assign a unique destination name and a subset to each valid candidate."""
    named_df = assign_unique_names(valid, existing=valid.limit(0)).filter(
        is_pdf(col("dest_name"))
    )
    assigned_df = assign_subsets(checkpoint(named_df), subset_size, key="dest_name")
    return assigned_df.withColumnRenamed("path", "source_path")
