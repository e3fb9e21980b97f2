"""Streaming jobs that clean downloaded Markdown and join it to OCR submissions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_interval,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from prosemill.functions.markup import MARKDOWN_RULES, Rule, apply_rules
from prosemill.operators.joins import broadcast_if_small, salted_left_join
from prosemill.operators.ocr_jobs import download_succeeded, parse_submissions
from prosemill.schemas import TABLE_SCHEMAS
from prosemill.sources.storage import METADATA_FOLDER, join_path
from prosemill.sources.stored_table import StoredTable
from prosemill.sources.tables import use_all_cores
from prosemill.streaming.runtime import RunOptions, get_checkpoint_location, start

_TEXT_COLUMN = "extracted_meaningful_text"
_CONVERTED_TEXT_SCHEMA = f"submission_id bigint, pdf_path string, pdf_id string, fetched_at timestamp, {_TEXT_COLUMN} string"


def get_clean_text_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of cleaned text that :func:`start_cleaning` appends to."""
    schema = "pdf_id string, fetched_at timestamp, clean_text string"
    return StoredTable(spark, join_path(output, "clean_text"), schema, compact=True)


def get_failed_download_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of failed downloads quarantined by :func:`start_cleaning`."""
    folder = join_path(output, "failed_downloads")
    return StoredTable(spark, folder, TABLE_SCHEMAS["markdown_files"], compact=True)


def start_cleaning(
    downloads_df: DataFrame,
    output: str,
    rules: Sequence[Rule] = MARKDOWN_RULES,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append each download's cleaned text to a table, and quarantine failed downloads."""
    text_table = get_clean_text_table(downloads_df.sparkSession, output)
    failed_table = get_failed_download_table(downloads_df.sparkSession, output)
    clean_text = apply_rules(col("body"), rules)

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        markdown_df = use_all_cores(batch_df).filter(download_succeeded())
        text_table.commit(
            markdown_df.withColumn("clean_text", clean_text), number=batch_id
        )
        failed_table.commit(batch_df.filter(~download_succeeded()), number=batch_id)

    return start(
        downloads_df, clean_batch, get_checkpoint_location(output, "clean"), options
    )


def get_converted_text_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of joined rows that :func:`start_download_join` appends to."""
    return StoredTable(
        spark, join_path(output, "converted_text"), _CONVERTED_TEXT_SCHEMA, compact=True
    )


def start_download_join(
    submissions_df: DataFrame,
    downloads_df: DataFrame,
    output: str,
    join_window: timedelta = timedelta(hours=24),
    max_delay: str | None = None,
    num_salts: int = 4,
    rules: Sequence[Rule] = MARKDOWN_RULES,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Join each submission to its job's download, if fetched within ``join_window`` afterwards.

    Either side may arrive first. By default there is no watermark, so late rows still match and the
    join state is unbounded. If the logs have a known ``max_delay``, such as ``"3 days"``, pass it
    to set a watermark that bounds the state.

    Each download is cleaned once on arrival and staged, and each batch looks up only the text for
    its matches. The join state holds just a download's id and timestamp, replicated ``num_salts``
    times. Salting guards against skew if the service assigns one job id to many submissions.
    """
    spark = submissions_df.sparkSession
    jobs_df = (
        parse_submissions(submissions_df)
        .filter(col("pdf_id").isNotNull())
        .withColumn("salt", pmod(F.hash("submission_id"), lit(num_salts)))
    )
    exploded_salt = explode(lit(list(range(num_salts)))).alias("salt")
    fetched_df = downloads_df.filter(col("http_status") == 200)
    download_keys_df = fetched_df.select("pdf_id", "fetched_at", exploded_salt)
    if max_delay:
        jobs_df = jobs_df.withWatermark("submitted_at", max_delay)
        download_keys_df = download_keys_df.withWatermark("fetched_at", max_delay)

    submitted_at = col("submitted_at")
    fetched_at = col("fetched_at")
    window_interval = make_interval(secs=lit(join_window.total_seconds()))
    is_in_window = (fetched_at >= submitted_at) & (
        fetched_at <= submitted_at + window_interval
    )
    distinct_jobs_df = jobs_df.dropDuplicates(["submission_id", "submitted_at"])
    matches_df = distinct_jobs_df.join(download_keys_df, ["pdf_id", "salt"]).filter(
        is_in_window
    )
    cleaned_df = downloads_df.filter(download_succeeded()).select(
        "pdf_id", "fetched_at", apply_rules(col("body"), rules).alias(_TEXT_COLUMN)
    )
    staging_table = StoredTable(
        spark,
        join_path(output, METADATA_FOLDER, "arrived"),
        _CONVERTED_TEXT_SCHEMA,
        compact=True,
    )
    output_table = get_converted_text_table(spark, output)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in staging_table.commits():
            # A replayed batch is already staged, but must be evaluated for Spark to commit state.
            batch_df.write.format("noop").mode("append").save()
        staged_df = staging_table.commit(
            batch_df.sortWithinPartitions("fetched_at"), number=batch_id
        )
        new_matches_df = staged_df.filter(col("submission_id").isNotNull()).drop(
            _TEXT_COLUMN
        )
        output_table.commit(
            _join_texts(new_matches_df, staging_table.read()), number=batch_id
        )

    matches_and_texts_df = matches_df.unionByName(cleaned_df, allowMissingColumns=True)
    return start(
        matches_and_texts_df,
        append_batch,
        get_checkpoint_location(output, "pair"),
        options,
    )


def _join_texts(matches_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Join each match to its text. A time filter prunes the scan, and a semi join the shuffle."""
    min_micros, max_micros = matches_df.agg(
        *(unix_micros(f("fetched_at")) for f in (F.min, F.max))
    ).first()
    time_range = (
        timestamp_micros(lit(micros).cast("bigint"))
        for micros in (min_micros, max_micros)
    )
    texts_df = staged_df.filter(
        col("fetched_at").between(*time_range) & col(_TEXT_COLUMN).isNotNull()
    )
    matched_texts_df = texts_df.join(
        broadcast_if_small(matches_df, "pdf_id"), "pdf_id", "left_semi"
    )
    joined_df = salted_left_join(
        matches_df,
        matched_texts_df.select("pdf_id", _TEXT_COLUMN),
        key="pdf_id",
        row_id="submission_id",
    )
    return joined_df.filter(col(_TEXT_COLUMN).isNotNull())
