"""Split a corpus into numbered, fixed-size subsets for batch filtering and conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, least, lit

from prosemill.functions.numbers import floor_div
from prosemill.operators.ordering import with_position

SUBSET_SIZE = 10_000


def subset_name(subset_id: Column) -> Column:
    """Return the folder name for a subset."""
    return concat(lit("subset_"), subset_id)


def assign_subsets(
    listing_df: DataFrame,
    size: int = SUBSET_SIZE,
    key: str = "path",
    first_position: int = 0,
) -> DataFrame:
    """Add ``position``, ordered by the unique ``key``, and ``subset_id``.

    Only the last subset can have fewer than ``size`` files.
    """
    if size < 1:
        raise ValueError(f"a subset needs room for at least one file, not {size}")
    numbered_df = with_position(listing_df, order=[key], start=first_position)
    return numbered_df.withColumn("subset_id", floor_div(col("position"), size) + 1)


def with_subset_file_count(
    assigned_df: DataFrame, size: int = SUBSET_SIZE
) -> DataFrame:
    """Add the file count of each row's subset, derived from the total count to avoid a join."""
    total_files = assigned_df.agg(count("*")).scalar()
    remaining_files = total_files - (col("subset_id") - 1) * size
    return assigned_df.withColumn("subset_files", least(lit(size), remaining_files))


def summarize_subsets(assigned_df: DataFrame) -> DataFrame:
    """Return each subset's folder name, file count, total listed bytes and path range."""
    return assigned_df.groupBy("subset_id").agg(
        subset_name(col("subset_id")).alias("subset_name"),
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
    )
