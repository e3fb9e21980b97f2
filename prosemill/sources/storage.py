"""Driver-side helpers for paths and small metadata files, using the Hadoop FileSystem API."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Subfolder of a job's output that holds all of the library's internal metadata.
METADATA_FOLDER = "_prosemill"


def join_path(folder: str, *names: str) -> str:
    """Append path segments to a folder."""
    return "/".join((folder.rstrip("/"), *names))


def escape_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def stat_file(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a file's modification time in milliseconds and its size in bytes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    return status.getModificationTime(), status.getLen()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents, if they are missing."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a metadata folder, or an empty list if it is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
