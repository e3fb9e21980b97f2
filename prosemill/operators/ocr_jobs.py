"""Reconstruct OCR job state from the submission, poll and download logs.

Polls are aggregated with min and max only. Both support map-side partial aggregation, which limits
skew from a job that is polled indefinitely, and neither is affected by duplicate or out-of-order
log rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from prosemill.functions.replies import job_decision, job_id
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.operators.joins import salted_left_join
from prosemill.operators.ordering import latest_per_key
from prosemill.sources.scratch import checkpoint

# Outcomes that produce Markdown or an error message.
OUTCOMES_WITH_TEXT = ("converted", "failed", "no_job")

# Error message prefixes used in the text manifest for a rejected upload and a failed job.
_NO_JOB_MESSAGE = "Error: No pdf_id in the response for "
_FAILED_MESSAGE = "Error in processing PDF: "


def download_succeeded() -> Column:
    """Return whether a download has HTTP status 200 and a non-null body. Never null."""
    return col("http_status").eqNullSafe(200) & col("body").isNotNull()


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Return each submission with the ``pdf_id`` of the job it started, or null if none."""
    parsed = with_pushdown_barrier(submissions, "pdf_id", job_id(col("reply")))
    return parsed.select("submission_id", "pdf_path", "submitted_at", "pdf_id")


def get_latest_jobs(submissions: DataFrame) -> DataFrame:
    """Return the ``pdf_id`` of the latest submission for each path."""
    latest = latest_per_key(
        parse_submissions(submissions), "pdf_path", "submitted_at", "submission_id"
    )
    return latest.select("pdf_path", "pdf_id")


def with_terminal_state(polls: DataFrame) -> DataFrame:
    """Add a ``decision`` struct, which is null unless the poll reports a terminal state.

    Its fields are ``decided_at``, ``poll_id``, ``status``, ``num_pages`` and ``reply``, in that
    order, so that taking the minimum selects a job's earliest terminal state.
    """
    terminal_state = col("_ended")
    decision = struct(
        col("polled_at").alias("decided_at"),
        "poll_id",
        terminal_state["status"].alias("status"),
        terminal_state["num_pages"].alias("num_pages"),
        "reply",
    )
    parsed = with_pushdown_barrier(polls, "_ended", job_decision(col("reply")))
    return parsed.withColumn(
        "decision", when(terminal_state.isNotNull(), decision)
    ).drop("_ended")


def get_terminal_states(polls: DataFrame) -> DataFrame:
    """Return the earliest ``decision`` for each job that reached a terminal state."""
    terminal_polls = with_terminal_state(polls).filter(col("decision").isNotNull())
    return terminal_polls.groupBy("pdf_id").agg(F.min("decision").alias("decision"))


def aggregate_job_states(polls: DataFrame) -> DataFrame:
    """Return each polled job's status and first and last poll times, in batch or streaming mode."""
    jobs = (
        with_terminal_state(polls)
        .groupBy("pdf_id")
        .agg(
            F.min(col("decision").dropFields("reply")).alias("decision"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
        )
    )
    return jobs.select(
        "pdf_id",
        coalesce("decision.status", lit("pending")).alias("status"),
        "decision.decided_at",
        "decision.num_pages",
        "first_polled_at",
        "last_polled_at",
    )


def get_job_start_times(submissions: DataFrame) -> DataFrame:
    """Return the earliest submission time for each job."""
    started = parse_submissions(submissions).filter(col("pdf_id").isNotNull())
    return started.groupBy("pdf_id").agg(F.min("submitted_at").alias("submitted_at"))


def resolve_jobs(
    submissions: DataFrame, polls: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return each submitted path's latest job, with ``outcome`` and ``md_extraction_result``."""
    jobs = get_latest_jobs(submissions).withColumn("_submitted", lit(True))
    resolved = _with_outcome(jobs, polls, downloads, row_id="pdf_path")
    return resolved.select("pdf_path", "pdf_id", "outcome", "md_extraction_result")


def with_conversions(
    documents: DataFrame, submissions: DataFrame, polls: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Add the :func:`resolve_jobs` columns by ``pdf_path``; unmatched rows get ``not_submitted``.

    If paths may be duplicated, ``documents`` should have a ``row_id``, which is used to salt the
    joins. The Markdown is joined last, so that it is shuffled only once.
    """
    jobs = get_latest_jobs(submissions).withColumn("_submitted", lit(True))
    if "row_id" in documents.columns:
        row_id = "row_id"
        joined = salted_left_join(documents, jobs, key="pdf_path", row_id="row_id")
    else:
        row_id = "pdf_path"
        joined = documents.join(jobs, "pdf_path", "left")
    # Checkpoint these narrow rows, because the next salted join reads them several times.
    resolved = _with_outcome(checkpoint(joined), polls, downloads, row_id)
    return resolved.select(
        *documents.columns, "pdf_id", "outcome", "md_extraction_result"
    )


def _with_outcome(
    jobs: DataFrame, polls: DataFrame, downloads: DataFrame, row_id: str
) -> DataFrame:
    markdown = downloads.filter(download_succeeded()).select(
        "pdf_id", col("body").alias("_body")
    )
    joined = salted_left_join(
        jobs, get_terminal_states(polls), markdown, key="pdf_id", row_id=row_id
    )
    outcome = (
        when(col("_submitted").isNull(), "not_submitted")
        .when(col("pdf_id").isNull(), "no_job")
        .when(col("decision").isNull(), "unfinished")
        .when(col("decision.status") == "error", "failed")
        .when(col("_body").isNull(), "fetch_failed")
        .otherwise("converted")
    )
    result = (
        when(col("outcome") == "no_job", concat(lit(_NO_JOB_MESSAGE), "pdf_path"))
        .when(
            col("outcome") == "failed", concat(lit(_FAILED_MESSAGE), "decision.reply")
        )
        .when(col("outcome") == "converted", col("_body"))
    )
    resolved = joined.withColumn("outcome", outcome).withColumn(
        "md_extraction_result", result
    )
    return resolved.drop("_submitted", "_body", "decision")
