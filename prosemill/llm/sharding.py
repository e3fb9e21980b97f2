"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. Rows are inserted in ring order, each at the
first node clockwise whose shard has spare capacity. Rows between two adjacent nodes share a probe
sequence, so planning needs only their count: no rows are collected, and the data is shuffled once.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, xxhash64

from prosemill.llm.expressions import literal_array, count_up_to
from prosemill.llm.frames import count_rows_per_cell, assign_to_runs
from prosemill.operators.execution import get_target_parallelism

_RING_START, _RING_SIZE = -(1 << 63), 1 << 64
_CELLS_PER_TASK = 8


class _ShardRun(NamedTuple):
    """A run of rows that are contiguous on the ring and fill consecutive slots of one shard."""

    rows: int
    shard: int
    first_slot: int
    home_shard: int


def build_hash_ring(
    num_shards: int, virtual_nodes: int, seed: int = 0
) -> list[tuple[int, int]]:
    """Return sorted ``(position, shard)`` pairs. Adding a shard does not move existing nodes."""

    def hash_node(shard: int, replica: int) -> int:
        digest = hashlib.blake2b(
            f"{seed}/{shard}/{replica}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, signed=True)

    return sorted(
        (hash_node(s, r), s) for s in range(num_shards) for r in range(virtual_nodes)
    )


def hash_to_ring(key: Column | str, seed: int = 0) -> Column:
    """Hash a key to its position on the ring."""
    return xxhash64(lit(seed), key)


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's maximum row count. With no slack, these sum to exactly ``num_rows``."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _fill_shards(
    node_shards: Sequence[int],
    first_nodes: Sequence[int],
    cell_sizes: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[_ShardRun]:
    """Assign each cell's rows to shards with capacity, probing clockwise from its first node."""
    loads = [0] * len(capacities)
    for node, remaining in zip(first_nodes, cell_sizes, strict=True):
        home_shard = node_shards[node]
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                yield _ShardRun(num_assigned, shard, loads[shard], home_shard)
                loads[shard] += num_assigned
                remaining -= num_assigned
            node += 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard``, gapless ``slot`` index within it, and first-choice ``home_shard``.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up. With no slack, counts
    differ by at most one; some slack reduces reassignment when shards or rows are added. Slots
    follow ring order, so each shard is also in pseudorandom order. The query plan embeds
    ``num_shards * virtual_nodes`` numbers.

    Only ``key`` is hashed, so null, empty, long and duplicate texts need no special handling. A
    null key is treated like any other value. Rows with duplicate keys get distinct slots, ordered
    by a hash of their columns, and a hot key is spread across tasks. Empty input produces empty
    output. Other columns are preserved, unless an added column has the same name.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_positions, node_shards = zip(
        *build_hash_ring(num_shards, virtual_nodes, seed), strict=True
    )
    # Extra split points keep the cells small when there are many rows but few shards.
    step = _RING_SIZE // (_CELLS_PER_TASK * get_target_parallelism(df.sparkSession))
    cell_starts = sorted(
        {*node_positions, *range(_RING_START, _RING_START + _RING_SIZE, step)}
    )
    first_nodes = [
        bisect_right(node_positions, start) % len(node_positions)
        for start in cell_starts
    ]

    position = hash_to_ring(key, seed)
    cell = count_up_to(cell_starts, position) - 1
    cell_sizes = count_rows_per_cell(df, cell, len(cell_starts))
    runs = list(
        _fill_shards(
            node_shards,
            first_nodes,
            cell_sizes,
            compute_shard_capacities(sum(cell_sizes), num_shards, slack),
        )
    )

    def build_shard_columns(run: Column, index: Column) -> dict[str, Column]:
        return {
            "shard": literal_array(r.shard for r in runs)[run].cast("int"),
            "slot": literal_array(r.first_slot for r in runs)[run] + index,
            "home_shard": literal_array(r.home_shard for r in runs)[run].cast("int"),
        }

    return assign_to_runs(
        df, cell, cell_sizes, position, (r.rows for r in runs), build_shard_columns
    )


def write_shards(
    assigned_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<n>/part=<m>``, sorted by slot."""
    parts_df = assigned_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)
