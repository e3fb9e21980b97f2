"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructType

from prosemill.operators.joins import broadcast_if_small
from prosemill.sources.storage import join_path, escape_glob, exists, list_names

# Compaction fan-in: this many commits of equal span are merged into one.
MERGED_COMMITS = 8

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(?:(\d+)-)?(\d+)_[0-9a-f]+")


class _Commit(NamedTuple):
    """A folder containing the rows of commits ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: str


class StoredTable:
    """A single-writer Parquet table stored as a folder of numbered commits.

    Each write attempt uses its own folder and becomes visible only once Spark writes the
    ``_SUCCESS`` marker. Nothing is overwritten or deleted, so earlier commits stay readable during
    and after a failed write. Use :meth:`latest` if each commit is a full version of the table, and
    :meth:`read` if each commit appends rows.

    Set ``narrow`` for tables with only a few fields per document. Their rows are rebalanced before
    writing; otherwise a scan of a million splits would produce a million small files.

    Set ``compact`` to enable tiered compaction. After a million commits, a read opens at most 50
    folders, and write amplification is 7x.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        narrow: bool = False,
        compact: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.narrow = narrow
        self.compact = compact
        self._known_to_writer: list[_Commit] | None = None

    def _live(self) -> list[_Commit]:
        """Return the successful, non-superseded commits. The list is cached after a write."""
        if self._known_to_writer is not None:
            return self._known_to_writer
        matches = filter(
            None,
            map(_COMMIT_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.folder)),
        )
        attempts = (
            _Commit(int(m[1] or m[2]), int(m[2]), join_path(self.folder, m[0]))
            for m in matches
        )
        active: list[_Commit] = []
        for attempt in sorted(
            attempts, key=lambda commit: (-commit.last, commit.first)
        ):
            is_superseded = active and attempt.last >= active[-1].first
            if not is_superseded and exists(
                self.spark, join_path(attempt.folder, "_SUCCESS")
            ):
                active.append(attempt)
        return active[::-1]

    def commits(self) -> dict[int, str]:
        """Return the active commit folders, keyed by their last commit number."""
        return {commit.last: commit.folder for commit in self._live()}

    def next_number(self) -> int:
        """Return the default number for the next commit."""
        return max(self.commits(), default=-1) + 1

    def commit(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Write the next commit and return its rows as stored.

        Passing a ``number``, such as a streaming batch id, makes replays idempotent: if the latest
        commit already has that number, its rows are returned and ``rows`` is not evaluated.
        """
        active = self._live()
        next_number = active[-1].last + 1 if active else 0
        number = next_number if number is None else number
        if number == next_number - 1:
            return self._read(active[-1:])
        if number < next_number:
            raise ValueError(
                f"{self.folder} is past commit {number}; was its progress lost?"
            )
        while self.compact and self._is_full_tier(tier := active[-MERGED_COMMITS:]):
            active = self._write(
                active, self._read(tier), tier[0].first, tier[-1].last, partition_by
            )
        output_df = rows.select(*self.schema.names)
        output_df = output_df.hint("rebalance") if self.narrow else output_df
        return self._read(
            self._write(active, output_df, number, number, partition_by)[-1:]
        )

    def snapshot(self, rows: DataFrame) -> DataFrame:
        """Write a commit that supersedes all earlier ones, and return its rows as stored."""
        return self._read(
            self._write([], rows.select(*self.schema.names), 0, self.next_number())
        )

    def read(self) -> DataFrame:
        """Read the rows of all active commits."""
        return self._read(self._live())

    def latest(self) -> DataFrame:
        """Read the latest commit, or return an empty DataFrame if there are no commits."""
        return self._read(self._live()[-1:])

    def unseen(self, rows: DataFrame, *key: str) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        if not self.commits():
            return rows
        return rows.join(self.read().select(*key).distinct(), list(key), "left_anti")

    @staticmethod
    def _is_full_tier(commits: list[_Commit]) -> bool:
        spans = {commit.last - commit.first for commit in commits}
        return len(commits) == MERGED_COMMITS and len(spans) == 1

    def _write(
        self,
        active: list[_Commit],
        rows: DataFrame,
        first: int,
        last: int,
        partition_by: str | None = None,
    ) -> list[_Commit]:
        span = f"{last:08d}" if first == last else f"{first:08d}-{last:08d}"
        new_commit = _Commit(
            first,
            last,
            join_path(self.folder, f"commit={span}_{uuid.uuid4().hex[:12]}"),
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(new_commit.folder, partitionBy=partition_by)
        self._known_to_writer = [
            *(commit for commit in active if commit.last < first),
            new_commit,
        ]
        return self._known_to_writer

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        folders = (escape_glob(commit.folder) for commit in commits)
        return reader.parquet(*folders).select(*self.schema.names)


class UpsertedTable:
    """A merge-on-read table for wide rows, with write cost proportional to the changed rows.

    Each commit holds only the changed rows, which supersede earlier rows with the same ``key``.
    Readers identify superseded rows from the key and version columns alone. The table is rewritten
    once superseded rows outnumber current ones.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str):
        self._changes = StoredTable(
            spark, folder, f"{schema}, _version bigint", compact=True
        )
        self._key = key

    def commits(self) -> dict[int, str]:
        """Return the active commit folders, keyed by their last commit number."""
        return self._changes.commits()

    def latest(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if there are no commits."""
        rows = self._changes.read()
        if len(self.commits()) > 1:
            max_versions_df = rows.groupBy(self._key).agg(
                F.max("_version").alias("_newest")
            )
            stale_df = rows.join(max_versions_df, self._key).filter(
                col("_version") < col("_newest")
            )
            stale_keys_df = broadcast_if_small(stale_df, [self._key, "_version"])
            rows = rows.join(stale_keys_df, stale_keys_df.columns, "left_anti").select(
                rows.columns
            )
        return rows.drop("_version")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert rows by key, and return them as stored."""
        if len(self.commits()) > 1:
            counts_df = self._changes.read().agg(count("*"), count_distinct(self._key))
            row_count, key_count = counts_df.first()
            if row_count > 2 * key_count:
                self.replace(self.latest())
        return self._changes.commit(self._versioned(rows)).drop("_version")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``, and return them as stored."""
        return self._changes.snapshot(self._versioned(rows)).drop("_version")

    def _versioned(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_version", lit(self._changes.next_number()).cast("bigint")
        )
