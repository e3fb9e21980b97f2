"""Track which source files have been copied to a destination folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.operators.joins import broadcast_if_small
from prosemill.sources.file_sink import WRITE_RESULT_SCHEMA, commit_staged_files
from prosemill.sources.storage import METADATA_FOLDER, join_path
from prosemill.sources.stored_table import StoredTable


class CopyLog:
    """Copy records keyed by source ``path``, with extra ``columns``. Makes reruns idempotent."""

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        self.folder = folder
        schema = f"path string, {columns}, {WRITE_RESULT_SCHEMA}"
        table_path = join_path(folder, METADATA_FOLDER, "copies")
        self.table = StoredTable(spark, table_path, schema, narrow=True, compact=True)

    def copied(self) -> DataFrame:
        """Return the copy records from all runs, excluding files whose bytes could not be read."""
        return self.table.read().filter(col("stored_path").isNotNull())

    def divide(self, files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the files still to be copied and the copy records of those already copied."""
        copied_df = self.copied()
        if not self.table.commits():
            return files_df, copied_df
        previous_copies_df = copied_df.join(
            broadcast_if_small(files_df, "path"), "path", "left_semi"
        )
        pending_paths_df = broadcast_if_small(
            files_df.join(previous_copies_df, "path", "left_anti"), "path"
        )
        return files_df.join(pending_paths_df, "path", "left_semi"), previous_copies_df

    def place(self, staged_df: DataFrame, dest_name: Column) -> DataFrame:
        """Commit staged files under their final names and return the persisted copy records."""
        return self.table.commit(commit_staged_files(staged_df, self.folder, dest_name))
