"""Build the final training corpus from existing OCR Markdown, without calling external services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from prosemill.functions.language import StopWordRule
from prosemill.functions.paths import normalize_manifest_path
from prosemill.functions.prose import continuous_text, drop_english
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.manifests import VERSION_COLUMNS, has_markdown, has_path
from prosemill.operators.ordering import latest_per_key
from prosemill.plans.results import JobResult, finalize_job
from prosemill.schemas import FILTER_MANIFEST_CSV_SCHEMA, TEXT_MANIFEST_CSV_SCHEMA
from prosemill.sources.csv_files import write_csv
from prosemill.sources.manifests import open_manifest
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable

DOCUMENT_STATUSES = ("exported", "empty", "failed", "missing")

_DOCUMENTS_SCHEMA = (
    "clean_path string, subset_id bigint, status string, english_paragraphs bigint,"
    " training_text string"
)


def _select_conversions(
    filter_manifest: DataFrame, text_manifest: DataFrame
) -> DataFrame:
    """Return each relevant document with the ``row_id`` and ``is_good`` of its best conversion."""

    def select_with_clean_path(
        manifest: DataFrame, *columns: Column | str
    ) -> DataFrame:
        path = normalize_manifest_path(col("pdf_path")).alias("clean_path")
        return manifest.filter(has_path()).select(path, *VERSION_COLUMNS, *columns)

    verdicts = select_with_clean_path(filter_manifest, "subset_id", "is_relevant")
    attempts = select_with_clean_path(text_manifest, has_markdown().alias("is_good"))
    relevant_df = latest_per_key(verdicts, "clean_path", *VERSION_COLUMNS).filter(
        "is_relevant"
    )
    best_attempts = latest_per_key(attempts, "clean_path", "is_good", *VERSION_COLUMNS)
    return relevant_df.select("clean_path", "subset_id").join(
        best_attempts, "clean_path", "left"
    )


def _build_corpus_documents(
    filter_df: DataFrame, text_df: DataFrame, language: StopWordRule
) -> DataFrame:
    conversions = checkpoint(_select_conversions(filter_df, text_df))
    is_good = col("is_good")
    successful_df = broadcast_if_small(
        conversions.filter(is_good), ["row_id", "clean_path", "subset_id"]
    )
    without_english = drop_english(col("md_extraction_result"), language)
    markdown = text_df.select("row_id", "md_extraction_result").join(
        successful_df, "row_id"
    )
    texts = with_pushdown_barrier(markdown, "sifted", without_english)
    texts = with_pushdown_barrier(
        texts, "training_text", continuous_text(col("sifted.kept_markdown"))
    )
    cleaned_df = texts.select(
        "clean_path",
        "subset_id",
        when(col("training_text") == "", "empty").otherwise("exported").alias("status"),
        "sifted.english_paragraphs",
        "training_text",
    )
    failure_status = (
        when(is_good.isNull(), "missing").otherwise("failed").alias("status")
    )
    unconverted_df = conversions.filter(~is_good.eqNullSafe(True)).select(
        "clean_path", "subset_id", failure_status
    )
    return cleaned_df.unionByName(unconverted_df, allowMissingColumns=True)


def build_corpus(
    spark: SparkSession,
    text_manifest: str | DataFrame,
    filter_manifest: str | DataFrame,
    output: str,
    language: StopWordRule = StopWordRule(),
) -> JobResult:
    """Export each relevant document as continuous text without English paragraphs.

    The manifests are joined on the decoded path. Each document uses its latest successful
    conversion, even if a later attempt failed. ``training.csv`` is partitioned by subset. Documents
    that are ``empty`` after cleaning, have only ``failed`` conversions or are ``missing`` from the
    text manifest go to ``set_aside.csv`` instead. ``subset_counts.csv`` has the counts per subset
    and status. A rerun overwrites all three outputs.
    """
    filter_input = open_manifest(
        spark, filter_manifest, FILTER_MANIFEST_CSV_SCHEMA, output
    )
    text_input = open_manifest(spark, text_manifest, TEXT_MANIFEST_CSV_SCHEMA, output)
    table = StoredTable(spark, join_path(output, "documents"), _DOCUMENTS_SCHEMA)
    status = col("status")
    documents = table.commit(
        _build_corpus_documents(filter_input.rows, text_input.rows, language)
    )

    training_df = documents.filter(status == "exported").selectExpr(
        "clean_path AS pdf_path",
        "training_text AS extracted_meaningful_text",
        "subset_id",
    )
    write_csv(training_df, join_path(output, "training.csv"), partition_by="subset_id")
    excluded_df = documents.filter(status != "exported").select(
        "clean_path", "subset_id", "status"
    )
    write_csv(excluded_df, join_path(output, "set_aside.csv"))
    status_counts = [count_if(status == name).alias(name) for name in DOCUMENT_STATUSES]
    write_csv(
        documents.groupBy("subset_id").agg(*status_counts),
        join_path(output, "subset_counts.csv"),
    )
    report = documents.agg(*status_counts).first().asDict()
    quarantined_count = filter_input.bad_records + text_input.bad_records
    return finalize_job(
        "corpus", output, documents, **report, quarantined=quarantined_count
    )
