"""Language verdict providers: a hosted model, a replay of its replies, and a stop-word rule."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    now,
    sha2,
    struct,
    when,
    xxhash64,
)

from prosemill.functions.language import EXCERPT_CHARS, StopWordRule
from prosemill.operators.joins import (
    broadcast_if_small,
    salted_left_join,
    materialize_and_check_size,
)
from prosemill.operators.ordering import latest_per_key
from prosemill.operators.verdicts import with_prompts, with_verdicts
from prosemill.services.calls import CallLimits, call_per_row, iter_request_batches
from prosemill.sources.scratch import materialize
from prosemill.sources.stored_table import StoredTable

_REPLY_LOG_SCHEMA = (
    "reply_id bigint, pdf_path string, replied_at timestamp, reply string, error string,"
    " prompt_sha256 string"
)


def reply_log_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of replies and errors that a :class:`HostedModel` logs in a folder."""
    return StoredTable(spark, folder, _REPLY_LOG_SCHEMA, compact=True)


def _default_to_false(judged_df: DataFrame) -> DataFrame:
    """Default documents with no reply to ``is_relevant = false`` and basis ``never_asked``."""
    has_verdict = col("basis").isNotNull()
    return judged_df.withColumns(
        {
            "is_relevant": when(has_verdict, col("is_relevant")).otherwise(False),
            "verdict_basis": coalesce("basis", lit("never_asked")),
        }
    ).drop("basis")


@dataclass(frozen=True)
class StopWordJudge:
    """Classifies documents with a stop-word rule, without calling an external service."""

    rule: StopWordRule = StopWordRule()

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the stop-word rule's verdict to each document."""
        is_relevant = self.rule.accepts(col("ocr_text")) & col("error").isNull()
        basis = lit("stop_words")
        return documents.withColumns(
            {"is_relevant": is_relevant, "verdict_basis": basis}
        )


@dataclass(frozen=True)
class ReplayJudge:
    """Replays previously recorded model verdicts, for example from a bulk request.

    ``verdicts`` has one row per path, as returned by
    :func:`prosemill.operators.verdicts.get_latest_verdicts`.
    """

    verdicts: DataFrame

    def restricted_to(self, files: DataFrame) -> ReplayJudge:
        """Return a judge with only the verdicts for ``files``.

        The verdicts are broadcast if they are small, to avoid shuffling the document text.
        """
        paths = broadcast_if_small(
            files.withColumnRenamed("path", "pdf_path"), "pdf_path"
        )
        matched_df = self.verdicts.join(paths, "pdf_path", "left_semi")
        return ReplayJudge(broadcast_if_small(matched_df, matched_df.columns))

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add each path's verdict, defaulting to false if it has none."""
        return _default_to_false(documents.join(self.verdicts, "pdf_path", "left"))


@dataclass(frozen=True)
class HostedModel:
    """Classifies documents with a user-supplied model and logs every reply in ``log_folder``.

    ``connect`` runs once per task and returns a function that maps a prompt to the raw reply.
    Replies are cached by prompt hash, so duplicate documents cost one call, and a rerun only sends
    new prompts and retries failed calls. With ``retry_unsettled``, it also retries prompts whose
    reply had no valid verdict, for example because it was truncated.
    """

    connect: Callable[[], Callable[[str], str]]
    log_folder: str = field(compare=False)
    language: str = "Indonesian"
    excerpt_chars: int | None = EXCERPT_CHARS
    limits: CallLimits = field(default=CallLimits(), compare=False)
    retry_unsettled: bool = False

    def log(self, spark: SparkSession) -> StoredTable:
        """Return the table of logged replies and errors."""
        return reply_log_table(spark, self.log_folder)

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add the model's verdict, which is false if the call failed or there was no text."""
        prompt_hash = when(col("error").isNull(), sha2("prompt", 256)).alias(
            "prompt_sha256"
        )
        row_id = monotonically_increasing_id().alias("_row_id")
        keyed_df = self._with_prompts(documents).select(
            *documents.columns, prompt_hash, row_id
        )
        keyed_df = materialize(keyed_df, "documents-to-judge")

        log = self.log(documents.sparkSession)
        hashes_df = broadcast_if_small(
            keyed_df.select("prompt_sha256").distinct(), "prompt_sha256"
        )

        def read_cached_replies() -> DataFrame:
            replies = log.read().join(hashes_df, "prompt_sha256", "left_semi")
            return with_verdicts(replies.withColumn("raw_reply", col("reply")))

        self._ask_unanswered(keyed_df, read_cached_replies(), log)
        if self.retry_unsettled:
            self._share_with_copies(keyed_df, read_cached_replies(), log)
        replies = read_cached_replies().select(
            "prompt_sha256", "replied_at", "basis", "is_relevant"
        )
        best_df = latest_per_key(
            replies, "prompt_sha256", col("basis") != "failed", "replied_at"
        )
        verdicts, is_small = materialize_and_check_size(best_df.drop("replied_at"))
        if is_small:
            judged_df = keyed_df.join(broadcast(verdicts), "prompt_sha256", "left")
        else:
            judged_df = salted_left_join(
                keyed_df, verdicts, key="prompt_sha256", row_id="_row_id"
            )
        return _default_to_false(judged_df).drop("prompt_sha256", "_row_id")

    def _with_prompts(self, documents: DataFrame) -> DataFrame:
        return with_prompts(documents, self.language, self.excerpt_chars)

    def _share_with_copies(
        self, keyed_df: DataFrame, replies: DataFrame, log: StoredTable
    ) -> None:
        """Log each valid reply for every path with the same prompt, so work lists see it too."""
        valid_df = replies.filter(col("basis") == "json")
        join_keys = ["prompt_sha256", "pdf_path"]
        unlogged_df = keyed_df.select(*join_keys, "_row_id").join(
            valid_df, join_keys, "left_anti"
        )
        latest_df = latest_per_key(
            valid_df.drop("pdf_path"), "prompt_sha256", "replied_at"
        )
        backfill_df = salted_left_join(
            unlogged_df, latest_df, key="prompt_sha256", row_id="_row_id"
        )
        log_columns = {
            "reply_id": xxhash64("reply_id", "pdf_path"),
            "replied_at": now(),
            "reply": col("raw_reply"),
        }
        log.commit(
            backfill_df.filter(col("basis").isNotNull()).withColumns(log_columns)
        )

    def _ask_unanswered(
        self, keyed_df: DataFrame, replies: DataFrame, log: StoredTable
    ) -> None:
        basis = col("basis")
        resolved_df = replies.filter(
            basis == "json" if self.retry_unsettled else basis != "failed"
        )
        pending_ids = (
            keyed_df.filter(col("prompt_sha256").isNotNull())
            .groupBy("prompt_sha256")
            .agg(min_by("_row_id", struct("pdf_path")).alias("_row_id"))
            .join(resolved_df, "prompt_sha256", "left_anti")
        )
        pending_df = keyed_df.join(
            broadcast_if_small(pending_ids, "_row_id"), "_row_id"
        )
        requests = self._with_prompts(pending_df).select(
            "prompt_sha256", "pdf_path", "prompt"
        )
        for batch in iter_request_batches(requests, self.limits):
            calls = call_per_row(
                batch,
                self.connect,
                lambda call_model, request: call_model(request["prompt"]),
                ["prompt_sha256", "pdf_path"],
                self.limits,
            )
            log.commit(
                calls.withColumnsRenamed(
                    {"call_id": "reply_id", "called_at": "replied_at"}
                )
            )
