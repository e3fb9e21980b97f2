"""Sources, triggers and sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from prosemill.operators.ordering import latest_per_key
from prosemill.schemas import TABLE_SCHEMAS
from prosemill.session import temporary_settings
from prosemill.sources.storage import METADATA_FOLDER, join_path, escape_glob
from prosemill.sources.stored_table import StoredTable
from prosemill.sources.tables import read_table

FILES_PER_BATCH = 1_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# State grows with the log, so keep it on disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream rows from Parquet files as they land in a folder.

    Spark reads a batch once for each of its paths that contains a glob character, such as a
    bracket. To avoid duplicates, a folder with such a path is read one file per batch. The file
    names themselves must not contain glob characters.
    """
    if escape_glob(folder) != folder:
        files_per_batch = 1
    # Raise maxFileAge to keep late files: by default Spark skips any a week older than the newest.
    source_options = {"maxFileAge": "36500d", "maxFilesPerTrigger": files_per_batch}
    return (
        spark.readStream.schema(schema)
        .options(**source_options)
        .parquet(escape_glob(folder))
    )


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a corpus table with :func:`read_parquet_stream`. Also supports in-place backfills."""
    return read_parquet_stream(
        spark, folder, TABLE_SCHEMAS[table_name], files_per_batch
    )


def replay_as_stream(
    df: DataFrame, table_name: str, folder: str, batches: int
) -> DataFrame:
    """Replay a corpus table's rows as about ``batches`` micro-batches, to test a streaming job.

    A file stream advances by whole files, so the rows are first copied, without a shuffle, into
    enough files in a new ``folder``. A table that already has many files needs no copy: use
    :func:`read_landing_stream` instead.
    """
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", -(-df.count() // batches)).parquet(folder)
    num_files = len(
        spark.read.schema(df.schema).parquet(escape_glob(folder)).inputFiles()
    )
    return read_landing_stream(spark, folder, table_name, max(num_files // batches, 1))


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming job.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query processes the
    available data and stops. ``state_partitions`` defaults to the session's shuffle partition
    count. Spark fixes it on the first start, and each partition adds overhead to every batch.
    """

    every: str | None = None
    state_partitions: int | None = None


def build_backfill_options(
    spark: SparkSession, data_dir: str, table_name: str
) -> RunOptions:
    """Build options for backfilling a table, capping state partitions at the useful parallelism."""
    num_splits = read_table(spark, data_dir, table_name).rdd.getNumPartitions()
    parallelism = max(num_splits, spark.sparkContext.defaultParallelism)
    return RunOptions(
        state_partitions=min(parallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def get_checkpoint_location(output: str, job_name: str) -> str:
    """Return the checkpoint location for a job's offsets and state."""
    return join_path(output, METADATA_FOLDER, f"{job_name}_progress")


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    options: RunOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, resuming from ``checkpoint_location`` if it exists."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    shuffle_conf = (
        {_SHUFFLE_PARTITIONS_KEY: options.state_partitions}
        if options.state_partitions
        else {}
    )
    # A query copies the session config on start, so the overrides can be temporary.
    with temporary_settings(
        stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF | shuffle_conf
    ):
        return writer.start(checkpointLocation=checkpoint_location)


class StreamingAggregateTable:
    """A merge-on-read sink for a streaming aggregation.

    Each batch commits only its updated rows, tagged with the batch id, and readers take the latest
    row per key. Write cost therefore scales with the batch size rather than the table size.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self.updates = StoredTable(
            spark, folder, f"{schema}, batch_id bigint", compact=True
        )
        self.key = key

    def save(self, updates_df: DataFrame, batch_id: int) -> None:
        """Commit one batch. A replay appends identical rows, leaving the result unchanged."""
        self.updates.commit(
            updates_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest_per_key(self.updates.read(), self.key, "batch_id").drop(
            "batch_id"
        )
