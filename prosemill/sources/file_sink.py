"""Write one named file per row from the executors.

These functions return lazy write results. Files are written when a result is evaluated, so
materialize it exactly once. Each write is atomic, and task retries are idempotent. Evaluate the
results within :func:`prosemill.session.limit_arrow_batch_size`, so that a task holds only a few
files in memory at a time.

If file names come from a join, call :func:`stage_files` before it and :func:`commit_staged_files`
after it. Content then goes directly from the scan to the destination, and only paths are shuffled.
"""

from __future__ import annotations

import errno
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    substring,
    unix_micros,
)
from pyspark.sql.types import StructType

from prosemill.sources.folder_scan import with_content
from prosemill.sources.storage import (
    METADATA_FOLDER,
    join_path,
    make_folder,
    qualify_path,
)
from prosemill.sources.task_io import FileSystems, MountedFileSystem

WRITE_RESULT_SCHEMA = (
    "stored_path string, byte_count bigint, content_sha256 string, set_aside boolean"
)

# Errors caused by an invalid or conflicting path rather than a storage failure.
_INVALID_PATH_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EILSEQ,
)


def write_files(
    files: DataFrame,
    folder: str,
    name: Column,
    modified_at: Column | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write each row's ``content`` to ``<folder>/<name>`` and return the write results.

    The :data:`WRITE_RESULT_SCHEMA` columns replace ``content`` in the output. Existing files are
    never modified unless ``replace`` is set. If the name conflicts with a file that has different
    content, or is not a valid file path under the folder, the content is quarantined in the
    metadata folder (``set_aside``) rather than lost. Rows with null content write no file.
    """
    with_metadata_df = files.withColumns(
        {
            "byte_count": octet_length("content").cast("bigint"),
            "content_sha256": sha2("content", 256),
        }
    )
    mtime_micros = (
        lit(None).cast("bigint") if modified_at is None else unix_micros(modified_at)
    )
    method = _FileWriter.replace if replace else _FileWriter.create
    return _apply_file_operation(
        with_metadata_df, folder, method, name, col("content"), mtime_micros
    )


def stage_files(files: DataFrame, folder: str) -> DataFrame:
    """Copy files to the folder's staging area for a later rename, keeping modification times."""
    results = write_files(
        with_content(files), folder, _build_staging_path(), col("modified_at"), True
    )
    return results.drop("stored_path", "set_aside")


def commit_staged_files(staged_df: DataFrame, folder: str, name: Column) -> DataFrame:
    """Rename staged files to ``<folder>/<name>``, handling conflicts like :func:`write_files`."""
    # The rows are tiny, but each needs a storage request, so repartition for parallelism.
    partitioned_df = staged_df.repartition(
        staged_df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    digest = col("content_sha256")
    return _apply_file_operation(
        partitioned_df, folder, _FileWriter.rename, name, _build_staging_path(), digest
    )


def _build_staging_path() -> Column:
    key = sha2("path", 256)
    return concat_ws(
        "/", lit(METADATA_FOLDER), lit("staged"), substring(key, 1, 2), key
    )


def _apply_file_operation(
    rows: DataFrame, folder: str, method: Callable, *arg_cols: Column
) -> DataFrame:
    """Call a :class:`_FileWriter` method for each row, and add ``stored_path`` and ``set_aside``."""
    make_folder(rows.sparkSession, folder)
    root = qualify_path(rows.sparkSession, folder)
    passthrough_fields = [field for field in rows.schema if field.name != "content"]
    passthrough_cols = [field.name for field in passthrough_fields]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _FileWriter(root)
        for batch in batches:
            arg_rows = zip(*map(_iter_values, batch.columns[len(passthrough_cols) :]))
            results = [method(writer, *row) for row in arg_rows]
            yield (
                batch.select(passthrough_cols)
                .append_column(
                    "stored_path", pa.array([path for path, _ in results], pa.string())
                )
                .append_column(
                    "set_aside", pa.array([flag for _, flag in results], pa.bool_())
                )
            )

    aliased_args = (column.alias(f"_{index}") for index, column in enumerate(arg_cols))
    schema = (
        StructType(passthrough_fields)
        .add("stored_path", "string")
        .add("set_aside", "boolean")
    )
    return rows.select(*passthrough_cols, *aliased_args).mapInArrow(
        process_batches, schema
    )


def _iter_values(column: pa.Array) -> Iterable:
    """Return a column's Python values, copying binary values lazily, one at a time."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return (content.as_py() for content in column)
    return column.to_pylist()


_WriteResult = tuple[str | None, bool]
_SKIPPED_RESULT: _WriteResult = (None, False)


class _FileWriter:
    """Per-task writer for a folder. Methods return the stored path and a quarantine flag."""

    def __init__(self, root: str):
        self.root = root
        self.files, self.base = FileSystems().resolve(root)
        if isinstance(self.files, MountedFileSystem) and not os.path.isdir(self.base):
            raise FileNotFoundError(
                f"this executor cannot see {root}; is the mount shared?"
            )
        # Shard temporary files across folders to avoid lock contention between tasks.
        shard = TaskContext.get().partitionId() % 64
        self.partial_folder = join_path(
            self.base, METADATA_FOLDER, "partial", str(shard)
        )
        self.files.make_folder(self.partial_folder)

    def replace(
        self, name: str | None, content: bytes | None, mtime_micros: int | None
    ) -> _WriteResult:
        """Write a file, overwriting any existing one."""

        def store(path: str) -> bool:
            self.files.write(path, content, mtime_micros, self.partial_folder)
            return True

        if content is None:
            return _SKIPPED_RESULT
        return self._store_or_set_aside(
            store, name, lambda: _sha256_hex(str(name).encode())
        )

    def create(
        self, name: str | None, content: bytes | None, mtime_micros: int | None
    ) -> _WriteResult:
        """Write a file if it does not already exist."""

        def store(path: str) -> bool:
            existing_content = self._read(path)
            if existing_content is None:
                self.files.write(path, content, mtime_micros, self.partial_folder)
            return existing_content in (None, content)

        if content is None:
            return _SKIPPED_RESULT
        return self._store_or_set_aside(store, name, lambda: _sha256_hex(content))

    def rename(
        self, name: str | None, staged_name: str, digest: str | None
    ) -> _WriteResult:
        """Rename a staged file to ``name``, unless a file with different content exists there."""
        staged_path = join_path(self.base, staged_name)

        def store(path: str) -> bool:
            existing_content = self._read(path)
            if existing_content is None:
                self.files.rename(staged_path, path)
            elif _sha256_hex(existing_content) == digest:
                # A previous attempt wrote this file, and may already have moved the staged copy.
                with suppress(OSError):
                    self.files.rename(staged_path, path)
            else:
                return False
            return True

        if digest is None:
            return _SKIPPED_RESULT
        return self._store_or_set_aside(store, name, lambda: digest)

    def _read(self, path: str) -> bytes | None:
        try:
            with self.files.open(path) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def _store_or_set_aside(
        self,
        store: Callable[[str], bool],
        name: str | None,
        get_quarantine_key: Callable[[], str],
    ) -> _WriteResult:
        try:
            if _is_safe_relative_path(name) and store(join_path(self.base, name)):
                return join_path(self.root, name), False
        except OSError as error:
            if error.errno not in _INVALID_PATH_ERRNOS:
                raise
        quarantine_path = join_path(METADATA_FOLDER, "set_aside", get_quarantine_key())
        store(join_path(self.base, quarantine_path))
        return join_path(self.root, quarantine_path), True


def _sha256_hex(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _is_safe_relative_path(name: str | None) -> bool:
    if name is None or "\0" in name:
        return False
    return all(part not in ("", ".", "..") for part in name.split("/"))
