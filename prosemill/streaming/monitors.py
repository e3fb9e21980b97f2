"""Streaming aggregations over the OCR poll log and the relevance reply log.

Late log rows are never dropped by default, so these jobs keep a few fields of state per OCR job and
per reply. The state is stored in RocksDB, so it is not limited by executor memory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from prosemill.functions.numbers import seconds_between, utc_hour
from prosemill.operators.ocr_jobs import aggregate_job_states
from prosemill.operators.verdicts import with_verdicts
from prosemill.sources.storage import join_path
from prosemill.streaming.runtime import (
    RunOptions,
    StreamingAggregateTable,
    get_checkpoint_location,
    start,
)

_JOB_STATUS_SCHEMA = (
    "pdf_id string, status string, decided_at timestamp, first_polled_at timestamp,"
    " last_polled_at timestamp"
)
_HOURLY_VERDICT_SCHEMA = (
    "hour_start timestamp, replies bigint, relevant bigint, rejected bigint, undecided bigint,"
    " failed_calls bigint, fallbacks bigint"
)


def _get_job_status_table(spark: SparkSession, output: str) -> StreamingAggregateTable:
    return StreamingAggregateTable(
        spark, join_path(output, "jobs"), _JOB_STATUS_SCHEMA, key="pdf_id"
    )


def start_job_tracking(
    polls_df: DataFrame, output: str, options: RunOptions = RunOptions()
) -> StreamingQuery:
    """Track each OCR job's status, correcting it if an earlier terminal poll arrives late."""
    table = _get_job_status_table(polls_df.sparkSession, output)
    return start(
        aggregate_job_states(polls_df),
        table.save,
        get_checkpoint_location(output, "jobs"),
        options,
        "update",
    )


def read_job_status(
    spark: SparkSession, output: str, timeout: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Read job statuses, flagging jobs pending for longer than ``timeout`` as ``overdue``.

    Pending time is measured up to the latest poll of any job. The flag is computed at read time
    because an abandoned job becomes overdue without producing any new rows.
    """
    table = _get_job_status_table(spark, output)
    latest_poll_time = table.updates.read().agg(F.max("last_polled_at")).scalar()
    elapsed_seconds = seconds_between(col("first_polled_at"), latest_poll_time)
    is_overdue = (col("status") == "pending") & (
        elapsed_seconds > timeout.total_seconds()
    )
    return table.read().withColumn("overdue", is_overdue)


def _get_hourly_verdict_table(
    spark: SparkSession, output: str
) -> StreamingAggregateTable:
    return StreamingAggregateTable(
        spark, join_path(output, "hours"), _HOURLY_VERDICT_SCHEMA, key="hour_start"
    )


def start_verdict_counting(
    replies_df: DataFrame,
    output: str,
    max_delay: str | None = None,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Deduplicate replies and count verdicts, failed calls and malformed replies per UTC hour.

    If the log has a known ``max_delay``, pass it to set a watermark that evicts older reply ids
    from the deduplication state.
    """
    verdicts_df = with_verdicts(replies_df.select("reply_id", "replied_at", "reply"))
    if max_delay:
        verdicts_df = verdicts_df.withWatermark("replied_at", max_delay)
    is_relevant = col("is_relevant")
    basis = col("basis")
    hourly_df = (
        verdicts_df.dropDuplicates(["reply_id", "replied_at"])
        .groupBy(utc_hour(col("replied_at")).alias("hour_start"))
        .agg(
            count("*").alias("replies"),
            count_if(is_relevant).alias("relevant"),
            count_if(~is_relevant).alias("rejected"),
            count_if(is_relevant.isNull()).alias("undecided"),
            count_if(basis == "failed").alias("failed_calls"),
            count_if(basis == "fallback").alias("fallbacks"),
        )
    )
    table = _get_hourly_verdict_table(replies_df.sparkSession, output)
    return start(
        hourly_df,
        table.save,
        get_checkpoint_location(output, "hours"),
        options,
        "update",
    )


def read_hourly_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly counts written by :func:`start_verdict_counting`."""
    return _get_hourly_verdict_table(spark, output).read()
