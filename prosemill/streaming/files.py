"""Streaming jobs that collate and filter PDFs as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators.documents import filter_pdf_files
from prosemill.operators.screening import SCREENED_SCHEMA, Screening, to_filter_manifest
from prosemill.plans.collate import CollatedFolder
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable
from prosemill.sources.tables import use_all_cores
from prosemill.streaming.runtime import RunOptions, get_checkpoint_location, start


def start_collation(
    scraped_df: DataFrame,
    destination: str,
    catalog_df: DataFrame | None = None,
    decoder: Decoder = PLAIN_DECODER,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Start a query that validates, names and copies scraped PDFs in micro-batches.

    The query shares :class:`CollatedFolder` metadata with batch collation. That metadata keeps
    names unique across batches, records rejected files, and makes batch replays idempotent.
    """
    folder = CollatedFolder(scraped_df.sparkSession, destination, catalog_df)
    existing_files = folder.present_files()

    def collate_batch(batch_df: DataFrame, _batch_id: int) -> None:
        folder.add(use_all_cores(batch_df), existing_files, decoder)

    return start(
        filter_pdf_files(scraped_df),
        collate_batch,
        get_checkpoint_location(destination, "collate"),
        options,
    )


def _get_screened_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, join_path(output, "screened"), SCREENED_SCHEMA, compact=True
    )


def _get_batch_count_table(spark: SparkSession, output: str) -> StoredTable:
    schema = "batch_id int, seen bigint, kept bigint"
    return StoredTable(spark, join_path(output, "batch_counts"), schema, compact=True)


def start_filtering(
    collated_df: DataFrame,
    output: str,
    config: Screening,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Start a query that screens each micro-batch of PDFs and appends to the filter manifest."""
    screened_table = _get_screened_table(collated_df.sparkSession, output)
    batch_count_table = _get_batch_count_table(collated_df.sparkSession, output)

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        screened_df = screened_table.commit(
            config.apply(use_all_cores(batch_df)), number=batch_id
        )
        counts_df = screened_df.agg(
            lit(batch_id).alias("batch_id"),
            count("*").alias("seen"),
            count_if("within_bounds").alias("kept"),
        )
        batch_count_table.commit(counts_df, number=batch_id)

    pdf_files_df = filter_pdf_files(collated_df, any_case=False)
    return start(
        pdf_files_df, screen_batch, get_checkpoint_location(output, "filter"), options
    )


def read_filter_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest that :func:`start_filtering` has built so far."""
    return to_filter_manifest(_get_screened_table(spark, output).read())


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the number of PDFs seen and kept by each batch of :func:`start_filtering`."""
    return _get_batch_count_table(spark, output).read()
