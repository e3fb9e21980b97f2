"""Train a classifier on language verdicts and use it to avoid most paid model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators import classifier
from prosemill.operators.documents import PageBounds, extract_text, filter_pdf_files
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.plans.results import JobResult, finalize_job
from prosemill.sources.csv_files import write_csv
from prosemill.sources.folder_scan import open_files
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable

_PREDICTIONS_SCHEMA = "row_id bigint, label boolean, score double, predicted boolean"
_ROUTES_SCHEMA = "pdf_path string, page_count int, score double, route string"


def train_and_save(manifest: DataFrame, output: str) -> str:
    """Train on a filter manifest's training split and return the saved model's path."""
    train_df, _ = classifier.train_test_split(manifest)
    model_path = join_path(output, "model.json")
    classifier.train(train_df).save(manifest.sparkSession, model_path)
    return model_path


def learn_language_verdict(
    spark: SparkSession, manifest: DataFrame, output: str
) -> JobResult:
    """Train a model, save it as ``model.json`` and report its metrics on the test split."""
    model = classifier.RelevanceModel.load(spark, train_and_save(manifest, output))
    _, test_df = classifier.train_test_split(manifest)
    predictions = model.score(test_df).withColumns(
        {"label": col("is_relevant"), "predicted": classifier.is_accepted(col("score"))}
    )
    result_df = StoredTable(
        spark, join_path(output, "held_out"), _PREDICTIONS_SCHEMA
    ).commit(predictions)
    return finalize_job(
        "learn", output, result_df, **classifier.compute_metrics(result_df)
    )


def route_uncertain_verdicts(
    spark: SparkSession,
    source: str | DataFrame,
    model_path: str,
    output: str,
    ask_one_in: int = 10,
    bounds: PageBounds = PageBounds(),
    decoder: Decoder = PLAIN_DECODER,
) -> JobResult:
    """Score eligible PDFs with a saved model and write the least confident to ``ask.csv``."""
    files = filter_pdf_files(open_files(spark, source), any_case=False)
    has_text_layer = col("ocr_text").isNotNull() & col("error").isNull()
    documents = with_pushdown_barrier(
        extract_text(files, decoder, bounds), "usable", has_text_layer
    )
    model = classifier.RelevanceModel.load(spark, model_path)
    scored_df = model.score(documents.filter("usable")).select(
        col("path").alias("pdf_path"), "page_count", "score"
    )
    routes_table = StoredTable(spark, join_path(output, "routes"), _ROUTES_SCHEMA)
    routed_df = routes_table.commit(
        classifier.route_by_confidence(scored_df, ask_one_in)
    )
    uncertain_count = write_csv(
        routed_df.filter(col("route") == "ask").drop("route"),
        join_path(output, "ask.csv"),
    )
    return finalize_job("route", output, routed_df, to_ask=uncertain_count)
