"""Remote calls from Spark tasks, with bounded concurrency and retries."""

from __future__ import annotations

import secrets
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.tables import read_parquet_files

_RESULT_SCHEMA = "call_id bigint, called_at timestamp, reply string, error string"
_RESULT_ARROW_TYPES = {
    "call_id": pa.int64(),
    "called_at": pa.timestamp("us", "UTC"),
    "reply": pa.string(),
    "error": pa.string(),
}


@dataclass(frozen=True)
class CallLimits:
    """Concurrency, batch size and retry limits for a service, independent of cluster size.

    At most ``tasks * threads_per_task`` calls are in flight at once. Results are committed after
    each batch of ``tasks * calls_per_task`` calls, so an interrupted run loses at most one batch.
    """

    tasks: int = 8
    threads_per_task: int = 4
    calls_per_task: int = 500
    attempts: int = 3
    retry_seconds: float = 1.0


def iter_request_batches(
    requests: DataFrame, limits: CallLimits
) -> Iterator[DataFrame]:
    """Materialize the requests once, without a shuffle, and yield them in bounded batches."""
    spark = requests.sparkSession
    scratch_path = new_scratch_path(spark, "requests")
    requests.write.option("maxRecordsPerFile", limits.calls_per_task).parquet(
        scratch_path
    )
    stored_df = spark.read.schema(requests.schema).parquet(scratch_path)
    file_counts = (
        stored_df.groupBy("_metadata.file_path").count().orderBy("file_path").collect()
    )
    batch_paths, batch_size = [], 0
    for file_path, row_count in file_counts:
        if batch_size + row_count > limits.tasks * limits.calls_per_task:
            yield read_parquet_files(spark, batch_paths, requests.schema)
            batch_paths, batch_size = [], 0
        batch_paths.append(file_path)
        batch_size += row_count
    if batch_paths:
        yield read_parquet_files(spark, batch_paths, requests.schema)


def call_per_row(
    requests: DataFrame,
    client_factory: Callable[[], Any],
    call: Callable[[Any, dict[str, Any]], str],
    key_cols: Sequence[str],
    limits: CallLimits,
) -> DataFrame:
    """Run ``call(client, request)`` for each row, with one client per task, shared by its threads.

    Returns ``key_cols`` plus ``call_id``, ``called_at`` and either a ``reply`` or, if every attempt
    raised, an ``error``. The result is lazy and each evaluation repeats the calls, so materialize
    it exactly once.
    """

    def call_with_retries(client: Any, request: dict[str, Any]) -> tuple:
        reply = error = None
        for attempt in range(limits.attempts):
            if attempt:
                time.sleep(limits.retry_seconds * 2 ** (attempt - 1))
            try:
                reply, error = call(client, request).encode("utf-8", "replace"), None
                break
            except Exception as exc:
                error = repr(exc).encode("utf-8", "replace")
        return secrets.randbits(63), time.time_ns() // 1000, reply, error

    def call_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        with ThreadPoolExecutor(limits.threads_per_task) as pool:
            for batch in batches:
                results = list(
                    pool.map(
                        lambda row: call_with_retries(client, row), batch.to_pylist()
                    )
                )
                output_batch = batch.select(list(key_cols))
                for index, (name, data_type) in enumerate(_RESULT_ARROW_TYPES.items()):
                    values = pa.array([result[index] for result in results], data_type)
                    output_batch = output_batch.append_column(name, values)
                yield output_batch

    fields = [*requests.select(*key_cols).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    return requests.repartition(limits.tasks, *key_cols).mapInArrow(
        call_batches, StructType(fields)
    )
