"""Language filtering queries: LLM prompts, logged replies, stop-word rule and trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.functions.language import StopWordRule
from prosemill.operators import verdicts
from prosemill.plans import filtering, learning
from prosemill.queries.recorded import build_replay_screening
from prosemill.reports import filtering as reports
from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.tables import read_documents, read_table


def build_filter_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter collated PDFs by page count, extract and classify their text, and write a manifest."""
    return filtering.build_filter_manifest(
        spark,
        read_documents(spark, data_dir, "collated_files"),
        new_scratch_path(spark, "filtered"),
        build_replay_screening(spark, data_dir),
    ).rows


def resume_verdict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of eligible PDFs that still need an LLM call, with the reason for each."""
    return filtering.list_unsettled_files(
        spark,
        read_documents(spark, data_dir, "collated_files"),
        read_table(spark, data_dir, "model_replies"),
        new_scratch_path(spark, "unsettled"),
    ).rows


def estimate_relevant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the filter's pass rate from a random sample of 500 collated PDFs."""
    collated_df = read_table(spark, data_dir, "collated_files")
    return reports.estimate_pass_rates(
        collated_df, build_replay_screening(spark, data_dir)
    )


def build_language_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM prompt for each extracted text, for use in a batch request."""
    texts_df = read_table(spark, data_dir, "filter_manifest").filter(
        col("ocr_text").isNotNull()
    )
    return verdicts.with_prompts(texts_df).select(
        "row_id", "excerpt", "truncated", "prompt"
    )


def parse_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the verdict from each distinct logged reply, including malformed replies."""
    return verdicts.parse_distinct_verdicts(
        read_documents(spark, data_dir, "model_replies")
    )


def parse_tagged_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reply with its output tags stripped, to find those the fallback misclassifies."""
    return verdicts.parse_unwrapped_verdicts(
        read_documents(spark, data_dir, "model_replies")
    )


def classify_language_offline(
    spark: SparkSession, data_dir: str, rule: StopWordRule = StopWordRule()
) -> DataFrame:
    """Compute the stop-word counts and verdict for each extracted text."""
    manifest_df = read_documents(spark, data_dir, "filter_manifest")
    return manifest_df.withColumn("score", rule.score(col("ocr_text"))).select(
        "row_id", "score.*"
    )


def offline_verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the stop-word rule and the LLM at two excerpt lengths."""
    return reports.compute_rule_agreement(
        read_documents(spark, data_dir, "filter_manifest")
    )


def learn_language_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the stored verdicts, save it, and predict on the holdout set."""
    manifest_df = read_documents(spark, data_dir, "filter_manifest")
    return learning.learn_language_verdict(
        spark, manifest_df, new_scratch_path(spark, "learned")
    ).rows


def route_uncertain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify collated PDFs with the trained model; route the least certain 10% to the paid LLM."""
    output_path = new_scratch_path(spark, "routed")
    model = learning.train_and_save(
        read_documents(spark, data_dir, "filter_manifest"), output_path
    )
    collated_df = read_documents(spark, data_dir, "collated_files")
    return learning.route_uncertain_verdicts(
        spark, collated_df, model, output_path
    ).rows
