"""PDF-to-Markdown converters: a hosted OCR service, and a replay of its logs."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from prosemill.functions.paths import file_name, normalize_upload_path
from prosemill.functions.replies import job_decision, job_id
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.ocr_jobs import download_succeeded, with_conversions
from prosemill.operators.ordering import latest_per_key
from prosemill.schemas import TABLE_SCHEMAS
from prosemill.services.calls import CallLimits, call_per_row, iter_request_batches
from prosemill.sources.folder_scan import read_bytes
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable

# Default upload options: request Markdown output with extra spaces removed.
OCR_OPTIONS = {"conversion_formats": {"md": True}, "rm_spaces": True}

_MAX_BACKOFF_SECONDS = 60.0
# The next batch may start once at most (batch size / this ratio) jobs are still pending.
_BATCH_TO_STRAGGLER_RATIO = 4


class Converter(Protocol):
    """Interface for converting PDFs to Markdown."""

    def convert(self, documents: DataFrame) -> DataFrame:
        """Add ``pdf_id``, ``outcome`` and ``md_extraction_result`` for each ``pdf_path``."""


class OcrClient(Protocol):
    """User-supplied client for an OCR service. Methods raise if a request fails or times out."""

    def submit(self, name: str, content: bytes, options: Mapping[str, Any]) -> str:
        """Upload a PDF and return JSON whose ``pdf_id`` identifies the new job."""

    def status(self, pdf_id: str) -> str:
        """Return JSON whose ``status`` is ``completed``, ``error`` or, if pending, anything else."""

    def fetch(self, pdf_id: str) -> str:
        """Return a completed job's Markdown."""


@dataclass(frozen=True)
class ReplayOcr:
    """Replays logs of submissions, polls and downloads."""

    submissions: DataFrame
    polls: DataFrame
    downloads: DataFrame

    def convert(self, documents: DataFrame) -> DataFrame:
        """Add the outcome of each path's latest submission."""
        return with_conversions(documents, self.submissions, self.polls, self.downloads)


class OcrLogs(NamedTuple):
    """Log tables of all requests to a hosted OCR service and their responses."""

    submissions: StoredTable
    polls: StoredTable
    downloads: StoredTable

    def recorded(self) -> ReplayOcr:
        """Return a replay of the current logs, preferring successful downloads to failed ones."""
        best_df = latest_per_key(
            self.downloads.read(), "pdf_id", download_succeeded(), "fetched_at"
        )
        return ReplayOcr(self.submissions.read(), self.polls.read(), best_df)


@dataclass(frozen=True)
class HostedOcr:
    """Converts PDFs with a user-supplied OCR service and logs every request in ``log_folder``.

    PDFs are uploaded in batches and all pending jobs are polled together, so no task blocks on a
    job. The next batch starts once only a few stragglers remain; these are polled along with it
    until their own deadline.

    Each step is committed before the next starts. A rerun polls unfinished jobs and fetches missing
    downloads without uploading the PDFs again. It retries rejected uploads and, with
    ``retry_failed``, jobs that ended in an error.

    Content is read from ``files``, a table with ``path`` and ``content``, if given, and otherwise
    from each path.
    """

    connect: Callable[[], OcrClient]
    log_folder: str
    files: DataFrame | None = None
    options: Mapping[str, Any] = field(default_factory=lambda: OCR_OPTIONS)
    poll_seconds: float = 2.0
    deadline_seconds: float = 3600.0
    retry_failed: bool = False
    limits: CallLimits = CallLimits()

    def logs(self, spark: SparkSession) -> OcrLogs:
        """Return the log tables, which use the corpus table schemas plus an ``error`` column."""

        def open_log(name: str) -> StoredTable:
            schema = f"{TABLE_SCHEMAS[name]}, error string"
            return StoredTable(
                spark, join_path(self.log_folder, name), schema, compact=True
            )

        return OcrLogs(
            *map(open_log, ("ocr_submissions", "ocr_polls", "markdown_files"))
        )

    def convert(self, documents: DataFrame) -> DataFrame:
        """Run any outstanding OCR work once per path, then add the results from the logs."""
        logs = self.logs(documents.sparkSession)
        stragglers = (
            self.limits.tasks * self.limits.calls_per_task // _BATCH_TO_STRAGGLER_RATIO
        )
        # These expressions are slow to build, so reuse them across batches.
        new_job_id = job_id(col("reply"))
        status = job_decision(col("reply"))["status"]
        pending = None
        for batch in iter_request_batches(
            self._open_work(documents, logs), self.limits
        ):
            jobs = self._start(batch, logs, new_job_id)
            jobs = jobs if pending is None else pending.union(jobs)
            # Match the partitioning of the calls, so deduplication needs no extra shuffle.
            by_job = jobs.repartition(self.limits.tasks, "pdf_id").groupBy("pdf_id")
            jobs = by_job.agg(F.min("deadline").alias("deadline"))
            pending = self._follow(jobs, logs, status, stragglers)
        if pending is not None:
            self._follow(pending, logs, status, stragglers=0)
        return logs.recorded().convert(documents)

    def _open_work(self, documents: DataFrame, logs: OcrLogs) -> DataFrame:
        """Return the paths that need an ``upload`` or have an existing job to resume."""
        paths = documents.select("pdf_path").dropna().distinct()
        outcome = col("outcome")
        should_retry = (outcome == "failed") & self.retry_failed
        needs_upload = outcome.isin("not_submitted", "no_job") | should_retry
        work_df = (
            logs.recorded()
            .convert(paths)
            .filter(needs_upload | outcome.isin("unfinished", "fetch_failed"))
            .select("pdf_path", "pdf_id", needs_upload.alias("upload"))
        )
        if self.files is None:
            return work_df
        work_df = checkpoint(work_df)
        contents = self.files.select(col("path").alias("pdf_path"), "content")
        # Broadcast the work list if small, so content is shuffled only once, to the calling tasks.
        upload_keys = contents.select("pdf_path", lit(True).alias("upload"))
        uploads = contents.join(
            broadcast_if_small(work_df.filter("upload"), work_df.columns), "pdf_path"
        )
        remaining_df = work_df.join(upload_keys, upload_keys.columns, "left_anti")
        return uploads.unionByName(remaining_df, allowMissingColumns=True)

    def _start(self, batch: DataFrame, logs: OcrLogs, new_job_id: Column) -> DataFrame:
        """Submit the batch's uploads and return its new and resumed jobs with their deadline."""
        submitted = logs.submissions.commit(self._submit(batch.filter("upload")))
        new_jobs = with_pushdown_barrier(submitted, "pdf_id", new_job_id)
        jobs = (
            batch.filter("NOT upload").select("pdf_id").union(new_jobs.select("pdf_id"))
        )
        return jobs.dropna().withColumn(
            "deadline", lit(time.monotonic() + self.deadline_seconds)
        )

    def _follow(
        self, pending: DataFrame, logs: OcrLogs, status: Column, stragglers: int
    ) -> DataFrame | None:
        """Poll and download with exponential backoff until at most ``stragglers`` jobs are pending.

        Returns the pending jobs, or None if there are none. Statuses are counted by an observation
        during the write, so a step with nothing to do triggers no Spark job.
        """
        backoff_seconds = self.poll_seconds
        is_completed = status == "completed"
        is_pending = status.isNull()
        metrics = count_if(is_completed).alias("completed"), count_if(is_pending).alias(
            "open"
        )
        while True:
            polled_at = time.monotonic()
            observation = Observation()
            polls = logs.polls.commit(
                self._poll(pending).observe(observation, *metrics)
            )
            status_counts = observation.get
            if status_counts["completed"]:
                logs.downloads.commit(
                    self._fetch(polls.filter(is_completed).select("pdf_id"))
                )
            if not status_counts["open"]:
                return None
            unexpired_df = pending.filter(col("deadline") > polled_at)
            pending = checkpoint(
                unexpired_df.join(polls.filter(is_pending), "pdf_id", "left_semi")
            )
            if (pending_count := pending.count()) <= stragglers:
                return pending if pending_count else None
            time.sleep(backoff_seconds)
            backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)

    def _call(
        self, requests: DataFrame, key: str, call: Callable[[OcrClient, dict], str]
    ) -> DataFrame:
        return call_per_row(requests, self.connect, call, [key], self.limits)

    def _submit(self, uploads: DataFrame) -> DataFrame:
        path = col("pdf_path")
        options = dict(self.options)
        if self.files is None:
            # Older manifests contain percent-encoded paths, so fall back to the decoded path.
            decoded_path = when(path.contains("%"), normalize_upload_path(path))
            content = coalesce(read_bytes(path), read_bytes(decoded_path))
            uploads = uploads.withColumn("content", content)

        def submit(client: OcrClient, upload: dict) -> str:
            if upload["content"] is None:
                return json.dumps(
                    {"error": "the file could not be read, and was not sent"}
                )
            return client.submit(upload["name"], upload["content"], options)

        calls = self._call(
            uploads.withColumn("name", file_name(path)), "pdf_path", submit
        )
        return calls.withColumn(
            "options_json", lit(json.dumps(options))
        ).withColumnsRenamed({"call_id": "submission_id", "called_at": "submitted_at"})

    def _poll(self, pending: DataFrame) -> DataFrame:
        calls = self._call(
            pending, "pdf_id", lambda client, job: client.status(job["pdf_id"])
        )
        return calls.withColumn("logged_at", col("called_at")).withColumnsRenamed(
            {"call_id": "poll_id", "called_at": "polled_at"}
        )

    def _fetch(self, completed: DataFrame) -> DataFrame:
        calls = self._call(
            completed, "pdf_id", lambda client, job: client.fetch(job["pdf_id"])
        )
        http_status = when(col("error").isNull(), 200)
        return calls.withColumn("http_status", http_status).withColumnsRenamed(
            {"called_at": "fetched_at", "reply": "body"}
        )
