"""Native DataFrame transformations shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from prosemill.llm.expressions import literal_array, count_up_to
from prosemill.operators.execution import with_pushdown_barrier, get_target_parallelism
from prosemill.operators.ordering import with_position
from prosemill.session import temporary_settings
from prosemill.sources.scratch import materialize

_MATERIALIZE_CONF = {
    # Materializing truncates the lineage, so shuffle files can be deleted right after the write.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit Arrow batch size: both the JVM and Python hold batches of full documents off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": 6 << 20,
}
_BROADCAST_THRESHOLD_BYTES = 32 << 20
_BYTES_PER_HASHED_ROW = 64
_SMALL_CELL_ROWS = 1_000


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """Return a temporary column name that is not already in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{stem}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct expression once per row and add its fields as top-level columns."""
    name = unique_column_name(rows, "result")
    struct_df = with_pushdown_barrier(rows, name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def row_hash() -> Column:
    """Return a hash of all columns, regardless of type, for use as a tiebreaker."""
    return xxhash64(struct("*").cast("string"))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``rows`` to shared storage, so the result survives executor loss.

    Materialize an aggregate before joining it to a DataFrame with a hot key: Spark optimizes a
    skewed join only when both sides are read directly from a shuffle.
    """
    with temporary_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return materialize(rows, label)


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size is within ``max_bytes``, else a merge join."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_HASHED_ROW
    total_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return materialized_df.hint("broadcast" if total_bytes <= max_bytes else "merge")


def with_ordinal(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a zero-based global row number sorted by ``order``, even if the sort keys are skewed.

    Ties are broken by :func:`row_hash`. Rows that still tie are interchangeable, so a materialized
    row id can spread them across tasks without changing the result.
    """
    sort_keys = [*order, row_hash(), monotonically_increasing_id()]
    key_names = [f"key_{i}" for i in range(len(sort_keys))]
    keyed_df = store(
        rows.select(struct("*"), *sort_keys).toDF("row", *key_names), "numbered-rows"
    )
    return with_position(keyed_df, key_names).select(
        "row.*", col("position").alias(name)
    )


def count_rows_per_cell(rows: DataFrame, cell: Column, num_cells: int) -> list[int]:
    """Return the row count of each cell from 0 to ``num_cells - 1``."""
    counts = dict(rows.groupBy(cell.alias("cell")).count().collect())
    return [counts.get(cell_id, 0) for cell_id in range(num_cells)]


def _with_ordinal_by_cell(
    rows: DataFrame, name: str, cell: Column, cell_sizes: Sequence[int], order: Column
) -> DataFrame:
    """Add a global row number by ``cell`` and ``order``, in one shuffle unless a cell is skewed."""
    if max(cell_sizes, default=0) > max(
        sum(cell_sizes) // get_target_parallelism(rows.sparkSession), _SMALL_CELL_ROWS
    ):
        return with_ordinal(rows, name, cell, order)
    cell_col = unique_column_name(rows, "cell")
    tiebreak_col = unique_column_name(rows, "tie")
    index_in_cell = (
        row_number().over(Window.partitionBy(cell_col).orderBy(order, tiebreak_col)) - 1
    )
    return (
        rows.withColumns({cell_col: cell, tiebreak_col: row_hash()})
        .withColumn(
            name,
            literal_array(accumulate(cell_sizes, initial=0))[col(cell_col)]
            + index_in_cell,
        )
        .drop(cell_col, tiebreak_col)
    )


def assign_to_runs(
    rows: DataFrame,
    cell: Column,
    cell_sizes: Sequence[int],
    order: Column,
    run_lengths: Iterable[int],
    build_columns: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Order rows by ``cell`` and ``order``, and assign them to consecutive runs of given lengths.

    ``build_columns`` maps a row's run id and its index within that run to the columns to add.
    ``cell_sizes`` (from :func:`count_rows_per_cell`) determines each cell's start offset, so a task
    only sorts its own cells. A cell larger than one task's share of the rows is split across tasks,
    with the same result.
    """
    temp_cols = unique_column_name(rows, "position"), unique_column_name(rows, "run")
    position, run_id = map(col, temp_cols)
    run_starts = list(accumulate(run_lengths, initial=0))
    return (
        _with_ordinal_by_cell(rows, temp_cols[0], cell, cell_sizes, order)
        .withColumn(temp_cols[1], count_up_to(run_starts, position) - 1)
        .withColumns(
            build_columns(run_id, position - literal_array(run_starts)[run_id])
        )
        .drop(*temp_cols)
    )
