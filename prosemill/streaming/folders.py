"""Stream the files in a folder through incremental file discovery.

Spark's built-in file stream source skips empty files and names that start with a dot or an
underscore, so this module lists the folder itself and streams the new entries. Each micro-batch
contains only file metadata; the consuming job reads the file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from prosemill.schemas import FILE_LISTING_SCHEMA
from prosemill.sources.folder_scan import list_folder
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import (
    METADATA_FOLDER,
    join_path,
    escape_glob,
    make_folder,
)
from prosemill.streaming.runtime import (
    RunOptions,
    read_parquet_stream,
    get_checkpoint_location,
    start,
)

_PATHS_PER_LISTING = 1_000
_LISTINGS_PER_BATCH = 100


def _get_arrivals_folder(output: str) -> str:
    return join_path(output, METADATA_FOLDER, "arrivals")


def discover_new_files(spark: SparkSession, root: str, output: str) -> None:
    """List ``root`` recursively and record the new paths for :func:`read_folder_stream`."""
    listing_df = list_folder(spark, root, recursive=True)
    arrivals_folder = _get_arrivals_folder(output)
    make_folder(spark, arrivals_folder)
    known_df = spark.read.schema(FILE_LISTING_SCHEMA).parquet(
        escape_glob(arrivals_folder)
    )
    new_df = checkpoint(listing_df.join(known_df, "path", "left_anti"))
    if not new_df.isEmpty():
        new_df.write.option("maxRecordsPerFile", _PATHS_PER_LISTING).parquet(
            arrivals_folder, mode="append"
        )


def read_folder_stream(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Stream each file under ``root`` once, regardless of name or size, for the job in ``output``.

    The stream contains the files that exist now. Use :func:`start_file_discovery` to pick up files
    that arrive later.
    """
    discover_new_files(spark, root, output)
    return read_parquet_stream(
        spark, _get_arrivals_folder(output), FILE_LISTING_SCHEMA, _LISTINGS_PER_BATCH
    )


def start_file_discovery(
    spark: SparkSession, root: str, output: str, every: str
) -> StreamingQuery:
    """Poll for new files at an interval such as ``"5 minutes"``. Each poll lists the whole tree."""
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )

    def poll_folder(_batch_df: DataFrame, _batch_id: int) -> None:
        discover_new_files(spark, root, output)

    return start(
        rate_reader.load(),
        poll_folder,
        get_checkpoint_location(output, "watch"),
        RunOptions(every),
    )
