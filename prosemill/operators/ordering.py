"""Order-dependent operators that stay parallel on skewed data.

A regular window sends each group to a single task. These operators range-partition the rows into
sorted partitions of similar size instead, so a large group spans many partitions. Each partition is
processed independently and needs only a one-row summary of the preceding partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    from_json,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from prosemill.operators.execution import coalesce_scan_partitions
from prosemill.sources.scratch import checkpoint

# Up to this many rows are selected with a top-k query and fetched with a pushed-down filter.
TOP_K_LIMIT = 1_000

_PARTITION_ID_COLUMN = "_slice"
_ROW_INDEX_COLUMN = "_index"
# monotonically_increasing_id() stores a row's index within its partition in the lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def latest_per_key(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    value_struct = struct(*(column for column in df.columns if column != key))
    latest_df = df.groupBy(key).agg(max_by(value_struct, struct(*order)).alias("_row"))
    return latest_df.select(key, "_row.*")


def _range_partition_and_index(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID and index within it.

    Range boundaries are sampled and may differ between evaluations. Checkpointing pins them, so
    the partition summaries stay consistent with the rows, even after an executor is lost.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        sorted_df.withColumns(
            {_PARTITION_ID_COLUMN: spark_partition_id(), _ROW_INDEX_COLUMN: row_index}
        )
    )


def with_position(
    df: DataFrame, order: Sequence[Column | str], start: int = 0
) -> DataFrame:
    """Add a global ``position`` by ``order``, counting from ``start``. Intended for narrow rows."""
    indexed_df = _range_partition_and_index(df, order)
    # Only one count per partition is collected to the driver.
    partition_sizes = dict(indexed_df.groupBy(_PARTITION_ID_COLUMN).count().collect())
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets_json = json.dumps(list(accumulate(ordered_sizes, initial=start)))
    offset = from_json(lit(offsets_json), "array<bigint>")[col(_PARTITION_ID_COLUMN)]
    return indexed_df.select(
        *df.columns, (offset + col(_ROW_INDEX_COLUMN)).alias("position")
    )


def with_rank(df: DataFrame, order: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Add a zero-based ``rank`` within each group. Expects narrow rows and non-null group keys."""
    indexed_df = _range_partition_and_index(df, [*group, *order])
    partition_keys = [*group, _PARTITION_ID_COLUMN]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can have rows in earlier partitions, so there is at most one
    # offset per partition to broadcast.
    offsets_df = (
        indexed_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, F.sum("count").over(preceding_window).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(*partition_keys).orderBy(_ROW_INDEX_COLUMN)
        )
        - 1
    )
    joined_df = indexed_df.join(broadcast(offsets_df), partition_keys, "left")
    return joined_df.select(
        *df.columns, (coalesce("_offset", lit(0)) + local_rank).alias("rank")
    )


def with_previous_row(
    df: DataFrame, order: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Add the ``previous`` row in each group as a struct, or null for the group's first row.

    Expects narrow rows and non-null group keys.
    """
    indexed_df = _range_partition_and_index(df, [*group, *order])
    partition_keys = [*group, _PARTITION_ID_COLUMN]
    row_struct = struct(*df.columns)
    group_window = Window.partitionBy(*group).orderBy(_PARTITION_ID_COLUMN)
    # Only a partition's first row can have its predecessor in another partition, so there is at
    # most one boundary row per partition to broadcast.
    boundary_rows_df = (
        indexed_df.groupBy(*partition_keys)
        .agg(max_by(row_struct, _ROW_INDEX_COLUMN).alias("_last"))
        .select(*partition_keys, lag("_last").over(group_window).alias("_handed_over"))
        .filter(col("_handed_over").isNotNull())
    )
    local_previous = lag(row_struct).over(
        Window.partitionBy(*partition_keys).orderBy(_ROW_INDEX_COLUMN)
    )
    joined_df = indexed_df.join(broadcast(boundary_rows_df), partition_keys, "left")
    return joined_df.select(
        *df.columns, coalesce(local_previous, "_handed_over").alias("previous")
    )


def paginate(
    df: DataFrame, key: str, order: Sequence[Column | str], count: int, offset: int = 0
) -> DataFrame:
    """Return ``count`` rows starting at ``offset``, with their ``position`` by ``order``.

    ``key`` must be unique, and ``order`` may reference only that column. Only the keys are sorted;
    the remaining columns, which may hold entire files, are fetched afterwards.
    """
    keys_df, end = df.select(key), offset + count
    if end > TOP_K_LIMIT:
        page_keys_df = with_position(keys_df, order).filter(
            col("position").between(offset, end - 1)
        )
        return df.join(page_keys_df, key).select(*df.columns, "position")
    top_rows = coalesce_scan_partitions(keys_df).orderBy(*order).limit(end).collect()
    page_keys = [lit(row[key]) for row in top_rows[offset:]]
    position = array_position(array(*page_keys), col(key)) + (offset - 1)
    return df.filter(col(key).isin(page_keys)).withColumn("position", position)


def sample_exactly(df: DataFrame, count: int, key: str, seed: int = 0) -> DataFrame:
    """Sample ``count`` rows without replacement, or return all rows if there are fewer.

    Sampling uses a seeded hash of the unique ``key``, so row order and retries do not affect it.
    """
    key_hash = xxhash64(lit(seed).cast("bigint"), key)
    return paginate(df, key, [key_hash, key], count).drop("position")
