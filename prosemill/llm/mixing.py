"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies a fractional number of copies of each document. Rounding these
independently would miss the target through sampling variance. Instead, fractional shares are
rounded in pairs: weight moves at random from one to the other until one is 0 or 1, which preserves
both expectations and their size-weighted sum. The share that is still fractional is paired with the
next one. Rounding runs as a tree reduction over bounded nodes, each of which passes at most one
fractional share to its parent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from prosemill.llm.batches import rebatch_by_group
from prosemill.llm.expressions import array_length, int_div, text_or_empty, words
from prosemill.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    store,
    with_ordinal,
)
from prosemill.operators.ordering import with_position

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Floating-point tolerance for treating a share as an integer.
_EPSILON = 1e-9


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up sources by name, using ``default`` for unlisted ones."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return lambda sources_df: sources_df.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cycle_index = (col("position") % len(cycle)).cast("int")
        ranked_df = with_position(sources_df, [asc_nulls_last("source")])
        return ranked_df.withColumn(
            "weight", lit([float(w) for w in cycle])[cycle_index]
        ).drop("position")

    return assign_weights


def with_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weighted share of ``budget`` times the total size.

    A target is capped at ``max_epochs`` times its ``source_size``. The excess is redistributed by
    weight among the other sources until none exceeds its cap. If every source is capped, the
    remaining budget is left unused.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        num_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", least(weight * size_per_weight, cap))
        size_per_weight = (budget * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def pivotal_round_pair(
    share: float, size: int, other_share: float, other_size: int, draw: float
):
    """Return both updated shares, at least one of which is 0 or 1. ``draw`` is uniform on [0, 1)."""
    max_gain = min((1 - share) * size, other_share * other_size)
    max_loss = min(share * size, (1 - other_share) * other_size)
    delta = max_gain if draw * (max_gain + max_loss) < max_loss else -max_loss
    return share + delta / size, other_share - delta / other_size


def round_shares_by_node(
    nodes: Sequence[int],
    shares: Sequence[float],
    sizes: Sequence[int],
    draws: Sequence[float],
) -> np.ndarray:
    """Round shares pairwise within each run of equal ``nodes``, leaving at most one fractional."""
    shares, pivot = list(shares), None
    for index, node in enumerate(nodes):
        candidates = [index]
        if pivot is not None and nodes[pivot] == node:
            shares[pivot], shares[index] = pivotal_round_pair(
                shares[pivot], sizes[pivot], shares[index], sizes[index], draws[index]
            )
            candidates.append(pivot)
        pivot = next(
            (i for i in candidates if _EPSILON < shares[i] < 1 - _EPSILON), None
        )
    rounded = np.round(shares)
    return np.where(np.abs(rounded - shares) <= _EPSILON, rounded, shares)


def _round_tree_level(columns: Sequence[str], batches: Iterator[pa.RecordBatch]):
    for table, nodes in rebatch_by_group(batches, ("source", "node")):
        inputs = (table[name].to_numpy().tolist() for name in ("share", "size", "draw"))
        shares = pa.array(round_shares_by_node(nodes.tolist(), *inputs))
        rounded = table.drop_columns("share").append_column("share", shares)
        yield from rounded.select(columns).to_batches()


def _round_shares(
    rows: DataFrame, most_documents: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each ``share`` to 0 or 1, except for at most one unpaired share per source."""
    is_fractional = (col("share") > _EPSILON) & (col("share") < 1 - _EPSILON)
    rounded_dfs, subtree_size = [], 1
    while subtree_size < most_documents:
        rounded_dfs.append(rows.filter(~is_fractional))
        draw = (
            shiftrightunsigned(xxhash64(lit(f"{seed}/{subtree_size}"), "ticket"), 11)
            / 2.0**53
        )
        # Round large documents first, so the leftover fraction tends to belong to a small one.
        level_df = (
            rows.filter(is_fractional)
            .withColumn("draw", draw)
            .repartition("source", "node")
            .sortWithinPartitions("source", "node", desc("size"), "draw", "share")
            .mapInArrow(partial(_round_tree_level, rows.columns), rows.schema)
        )
        rows = store(
            level_df.withColumn("node", int_div(col("node"), lit(fan_in))), "duels"
        )
        subtree_size *= fan_in
    return reduce(DataFrame.union, rounded_dfs, rows)


def _non_negative_size(size: Column | None) -> Column:
    raw_size = (
        array_length(words(text_or_empty())) if size is None else size.cast("bigint")
    )
    return greatest(raw_size, lit(0)).alias("size")


def _with_sampling_key(sizes_df: DataFrame) -> DataFrame:
    """Add the sampling key ``ticket``: ``doc_id``, or a row number if any id repeats or is null."""
    num_rows, num_distinct_ids = sizes_df.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    if num_rows == num_distinct_ids:
        return sizes_df.withColumn("ticket", col("doc_id"))
    return with_ordinal(sizes_df, "ticket", *sizes_df.columns)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    fan_in: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document are needed to meet its ``source``'s target.

    The result has ``doc_id``, ``source``, ``size`` (word count by default), ``source_size``,
    ``target`` (see :func:`with_source_targets`), ``copies`` and ``taken`` (copies times size).
    ``copies`` is the target divided by the source size, randomly rounded up or down without bias.
    Only each source's last fractional share is rounded to the nearest integer, so a source misses
    its target by at most half a document. All random draws are hashes of ``seed`` and ``doc_id``,
    so the result is deterministic across partitionings, retries and reruns.

    A null source is treated as a separate source. Null and empty texts have size 0 and get no
    copies. Long texts are never split. Documents of equal size are paired in the order of their
    draws. Duplicate rows and rows with a null id each count as a document; if there are any, all
    rows use their row number as the sampling key, so that a hot id cannot skew a node. Empty input
    yields empty output. Other columns are ignored, regardless of their names.
    """
    if budget < 0 or max_epochs < 0 or fan_in < 2:
        raise ValueError(
            "budget and max_epochs must not be negative, and fan_in at least 2"
        )
    sizes_df = _with_sampling_key(
        store(docs.select("doc_id", "source", _non_negative_size(size)), "mix-sizes")
    )
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets_df = with_source_targets(
        store(weighting(totals_df), "mix-sources"), budget, max_epochs
    )
    most_documents = targets_df.agg(F.max("documents")).first()[0] or 0

    target_lookup_df = broadcast_if_small(
        targets_df.withColumnRenamed("source", "name")
    )
    epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    num_leaves = ceil(col("documents") / fan_in)
    base_cols = ("doc_id", "source", "size", "source_size", "target")
    shares_df = sizes_df.join(
        target_lookup_df, col("source").eqNullSafe(col("name"))
    ).select(
        *base_cols,
        "ticket",
        floor(epochs).alias("whole"),
        (epochs % 1).alias("share"),
        pmod(xxhash64(lit(seed), "ticket"), num_leaves).alias("node"),
    )
    copies = col("whole") + (col("share") >= 0.5).cast("bigint")
    return _round_shares(shares_df, most_documents, fan_in, seed).select(
        *base_cols, copies.alias("copies"), (copies * col("size")).alias("taken")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to the ``copies`` computed by :func:`plan_mix`.

    Rows with the same id and source, including nulls, split their total copies evenly. A hot key is
    spread across multiple tasks.
    """
    temp_cols = [
        unique_column_name(docs, stem) for stem in ("key", "copies", "rows", "turn")
    ]
    key_col, copies_col, row_count_col, ordinal_col = temp_cols
    join_key = struct("doc_id", "source")
    copies_df = plan.groupBy(join_key.alias(key_col)).agg(F.sum("copies"), count("*"))
    copies_df = store(
        copies_df.toDF(key_col, copies_col, row_count_col).filter(col(copies_col) > 0),
        "mix-copies",
    )

    keyed_df = docs.withColumn(key_col, join_key)
    if copies_df.filter(col(row_count_col) > 1).isEmpty():
        keyed_df = keyed_df.withColumn(ordinal_col, lit(0))
    else:
        keyed_df = with_ordinal(keyed_df, ordinal_col, key_col)
    # Rows with the same key have consecutive ordinals, so each gets a distinct remainder.
    copies_per_row = int_div(
        col(copies_col) + col(ordinal_col) % col(row_count_col), col(row_count_col)
    ).cast("int")
    joined_df = keyed_df.join(copies_df.hint("merge"), key_col)
    return joined_df.withColumn(
        ordinal_col, explode(array_repeat(lit(0), copies_per_row))
    ).drop(*temp_cols)
