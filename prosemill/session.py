"""Spark session creation and configuration tuned for the library's jobs."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each row holds a whole document, so the default 4,096 rows per batch could use gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Batch size for passing file content between the JVM and Python; may be exceeded by one file.
FILE_BATCH_BYTES = 2 << 20

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Any session gives the same results."""
    builder = SparkSession.builder.appName("prosemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings that have no per-query option, and restore them on exit."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size for actions that pass whole files to Python.

    A Python worker uses several batches' worth of memory and retains it after its task ends.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": FILE_BATCH_BYTES}
    return temporary_settings(spark, settings)
