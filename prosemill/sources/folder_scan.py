"""List folders and read their files on the executors.

Jobs take their input files as a DataFrame with ``path``, ``modified_at`` and ``length``. A file
table already includes ``content``. For a folder listing, :func:`with_content` adds it as late as
possible, so that only paths pass through filters and shuffles.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    octet_length,
    sha2,
    substr,
    timestamp_millis,
)

from prosemill.schemas import FILE_LISTING_SCHEMA
from prosemill.session import FILE_BATCH_BYTES
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import (
    join_path,
    stat_file,
    exists,
    is_folder,
    qualify_path,
)
from prosemill.sources.task_io import FileSystems

_FOLDERS_PER_TASK = 2_000
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 256 << 20

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_folder": pa.bool_(),
    }
)

# Errors specific to one file. Any other may be a storage failure, so it fails the task for a retry.
_UNREADABLE_FILE_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


def list_file(spark: SparkSession, location: str) -> DataFrame:
    """Return a listing that contains a single file."""
    if not exists(spark, location):
        raise FileNotFoundError(f"no such file or folder: {location}")
    modified_millis, length = stat_file(spark, location)
    return spark.range(1, numPartitions=1).select(
        lit(qualify_path(spark, location)).alias("path"),
        timestamp_millis(lit(modified_millis)).alias("modified_at"),
        lit(length).cast("bigint").alias("length"),
    )


def list_folder(
    spark: SparkSession,
    root: str,
    recursive: bool = False,
    folders_per_task: int = _FOLDERS_PER_TASK,
) -> DataFrame:
    """List every file in a folder exactly once, regardless of its name, optionally recursively.

    A single folder can only be listed sequentially. Where each file's modification time and length
    need a separate stat call, as on a mounted file system, the calls run across all executors.
    """
    files = _list_entries(spark, root, recursive, folders_per_task)
    needs_stat = col("length").isNull()
    to_stat_df = files.filter(needs_stat).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    with_metadata_df = to_stat_df.select("path").mapInArrow(
        _stat_files, FILE_LISTING_SCHEMA
    )
    return checkpoint(files.filter(~needs_stat).union(with_metadata_df))


def list_paths(spark: SparkSession, folder: str) -> DataFrame:
    """List only the ``path`` of each file in a folder, avoiding per-file stat calls."""
    return _list_entries(spark, folder, recursive=False, folders_per_task=0).select(
        "path"
    )


def _stat_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_systems = FileSystems()
    for batch in batches:
        resolved_paths = map(file_systems.resolve, batch["path"].to_pylist())
        mtimes, lengths = zip(
            *(fs.describe(path) for fs, path in resolved_paths), strict=True
        )
        yield pa.record_batch(
            [batch["path"], mtimes, lengths], schema=_ENTRY_SCHEMA.remove(3)
        )


def _list_entries(
    spark: SparkSession, root: str, recursive: bool, folders_per_task: int
) -> DataFrame:
    """List files with whatever metadata the folder listing provides.

    Each task walks at most ``folders_per_task`` folders beyond those assigned to it, and returns
    the unvisited ones. The next pass repartitions these evenly, so a skewed tree in which one site
    holds most of the folders is still walked by all executors.
    """
    if not is_folder(spark, root):
        raise FileNotFoundError(f"no such folder: {root}")
    budget = folders_per_task if recursive else 0

    def list_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _walk(
            [path for batch in batches for path in batch["path"].to_pylist()], budget
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_ENTRY_SCHEMA)

    folders = spark.range(1, numPartitions=1).select(
        lit(qualify_path(spark, root)).alias("path")
    )
    files = None
    while True:
        entries_df = checkpoint(
            folders.mapInArrow(
                list_batches, f"{FILE_LISTING_SCHEMA}, is_folder boolean"
            )
        )
        new_files = entries_df.filter(~col("is_folder")).drop("is_folder")
        files = new_files if files is None else files.union(new_files)
        folders = entries_df.filter("is_folder").select("path")
        if not recursive or folders.isEmpty():
            return files
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "path")


def _walk(folders: list[str], budget: int) -> Iterator[tuple]:
    """Yield the files in ``folders`` and up to ``budget`` subfolders, then the unvisited folders."""
    file_systems = FileSystems()
    pending = deque(folders)
    remaining_visits = len(folders) + budget
    while pending and remaining_visits:
        remaining_visits -= 1
        folder = pending.popleft()
        fs, path = file_systems.resolve(folder)
        for entry in fs.entries(path):
            if entry.is_folder:
                pending.append(join_path(folder, entry.name))
            else:
                yield join_path(
                    folder, entry.name
                ), entry.modified_micros, entry.length, False
    for folder in pending:
        yield folder, None, None, True


def open_files(
    spark: SparkSession, source: str | DataFrame, recursive: bool = False
) -> DataFrame:
    """Return a job's input files from either a folder path or a file table."""
    return (
        source
        if isinstance(source, DataFrame)
        else list_folder(spark, source, recursive)
    )


def read_bytes(path: Column) -> Column:
    """Return the content of the file at each path, or null if it is missing or unreadable."""

    def read_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_systems = FileSystems()
        for paths in batches:
            contents, batch_bytes = [], 0
            for location in paths.to_pylist():
                if batch_bytes >= FILE_BATCH_BYTES:
                    yield pa.array(contents, pa.binary())
                    contents, batch_bytes = [], 0
                contents.append(_read_or_none(file_systems, location))
                batch_bytes += len(contents[-1] or b"")
            yield pa.array(contents, pa.binary())

    return arrow_udf(read_batches, "binary")(path)


def _read_or_none(file_systems: FileSystems, location: str | None) -> bytes | None:
    if location is None:
        return None
    fs, path = file_systems.resolve(location)
    try:
        with fs.open(path) as file:
            return file.read()
    except _UNREADABLE_FILE_ERRORS:
        return None


def repartition_by_file_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing for reading, based on total file size rather than row size."""
    total_bytes = listing.agg(F.sum("length")).first()[0] or 0
    cores = listing.sparkSession.sparkContext.defaultParallelism
    # Range partitioning by path co-locates a folder's files, and so any output split by folder.
    return listing.repartitionByRange(
        max(cores, math.ceil(total_bytes / _BYTES_PER_TASK)), "path"
    )


def with_content(files: DataFrame) -> DataFrame:
    """Add a ``content`` column to a file listing, unless it already has one."""
    if "content" in files.columns:
        return files
    return repartition_by_file_size(files).withColumn(
        "content", read_bytes(col("path"))
    )


def scan_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return the relative path, size and SHA-256 of every file under ``root``."""
    files = with_content(list_folder(spark, root, recursive=True))
    prefix = join_path(qualify_path(spark, root), "")
    return files.select(
        substr("path", lit(len(prefix) + 1)).alias("relative_path"),
        octet_length("content").cast("bigint").alias("byte_count"),
        sha2("content", 256).alias("content_sha256"),
    )
