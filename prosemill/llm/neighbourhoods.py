"""Verify candidate pairs without materialising them.

Items that share a blocking key are candidates. Each key has one representative item, its *anchor*,
and the items of all keys with the same anchor form a *neighbourhood*. Every candidate pair is thus
in some neighbourhood, and an item is shuffled once per anchor instead of once per key or pair.

A task processes a *tile*, one or two size-bounded blocks of a neighbourhood, and returns only
verified links. A neighbourhood may hold a third of the corpus, so connected components are first
computed within blocks. Only members outside the largest component are then compared with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from prosemill.llm.batches import lengths_to_offsets, rebatch_by_group
from prosemill.llm.components import DisjointSets, connected_components
from prosemill.llm.frames import store
from prosemill.operators.execution import get_target_parallelism
from prosemill.operators.joins import salted_left_join

# Returns whether two items of a tile, given by index, still need to be compared.
PairFilter = Callable[[int, int], bool]
# Yields (index, index, similarity) for each matching pair in a tile that passes the filter.
Matcher = Callable[[list[dict], PairFilter], Iterator[tuple[int, int, float]]]

# Each member is assigned to two small blocks, and hash assignment needs headroom for skew.
_REFINEMENT_FACTOR = 3
_TILE_COLUMNS = ("anchor", "first_block", "second_block")
_LINK_SCHEMA = pa.schema(
    {"left_id": pa.int64(), "right_id": pa.int64(), "similarity": pa.float64()}
)

get_tile_key = itemgetter(*_TILE_COLUMNS)


def _find_tile_links(
    items: list[dict], matcher: Matcher, spanning: bool
) -> Iterator[dict]:
    is_single_block = [item["first_block"] == item["second_block"] for item in items]
    blocks, labels = ([item[name] for item in items] for name in ("block", "component"))
    union_find = DisjointSets()

    def should_compare(i: int, j: int) -> bool:
        belongs_to_tile = is_single_block[i] or blocks[i] != blocks[j]
        return belongs_to_tile and union_find.find(labels[i]) != union_find.find(
            labels[j]
        )

    for i, j, similarity in matcher(items, should_compare):
        if spanning:
            union_find.merge(labels[i], labels[j])
        left_id, right_id = sorted((items[i]["id"], items[j]["id"]))
        yield {"left_id": left_id, "right_id": right_id, "similarity": similarity}


def _match_tiles(
    matcher: Matcher, spanning: bool, pooled: bool, batches: Iterator[pa.RecordBatch]
):
    for table, tile_ids in rebatch_by_group(batches, _TILE_COLUMNS):
        links = []
        for start, end in pairwise(
            lengths_to_offsets([len(table)] if pooled else np.bincount(tile_ids))
        ):
            links += _find_tile_links(table[start:end].to_pylist(), matcher, spanning)
        yield pa.RecordBatch.from_pylist(links, _LINK_SCHEMA)


def _verify_candidates(
    assignments: DataFrame,
    items: DataFrame,
    matcher: Matcher,
    spanning: bool,
    pooled: bool = False,
) -> DataFrame:
    """Join each item once per neighbourhood, replicate it to its ``tiles``, and run the matcher."""
    joined = assignments.select("id", "anchor", "component", "tiles").join(
        items.hint("merge"), "id"
    )
    return (
        joined.select(*items.columns, "anchor", "component", inline("tiles"))
        .repartition(get_target_parallelism(items.sparkSession), *_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS, "id")
        .mapInArrow(
            partial(_match_tiles, matcher, spanning, pooled),
            "left_id bigint, right_id bigint, similarity double",
        )
    )


def _tile_assignment(block: Column, other_block: Column) -> Column:
    first = least(block, other_block)
    second = greatest(block, other_block)
    return struct(
        block.alias("block"), first.alias("first_block"), second.alias("second_block")
    )


def _assign_block(num_blocks: Column, seed: int) -> Column:
    return pmod(xxhash64("id", lit(seed)), num_blocks)


def _tiles_for_block(block: Column, num_blocks: Column) -> Column:
    """Return the tiles that pair ``block`` with each of the first ``num_blocks`` blocks."""
    return transform(
        sequence(lit(0), num_blocks - 1), lambda other: _tile_assignment(block, other)
    )


def _with_block_counts(
    members: DataFrame, max_block_items: int, max_block_weight: int
) -> DataFrame:
    """Add the block counts of each member's neighbourhood, and drop singleton neighbourhoods.

    ``blocks`` are compared pairwise, so their size grows with the neighbourhood to limit
    replication. ``small_blocks`` are matched independently, and have the same size in any
    neighbourhood.
    """
    members = store(members, "members")
    count = F.count("*")
    blocks_by_count = ceil(
        count / greatest(lit(max_block_items), sqrt(count * max_block_items / 8))
    )
    num_blocks = least(
        greatest(blocks_by_count, ceil(F.sum("weight") / max_block_weight)), count
    )
    num_refined_blocks = _REFINEMENT_FACTOR * greatest(
        num_blocks, ceil(count / max_block_items)
    )
    num_small_blocks = when(num_blocks > 1, num_refined_blocks).otherwise(1)
    sizes = members.groupBy("anchor").agg(
        num_blocks.alias("blocks"),
        num_small_blocks.alias("small_blocks"),
        count.alias("count"),
    )
    sizes = store(sizes.filter(col("count") > 1), "neighbourhoods")
    return members.join(sizes, "anchor").select(
        "id", "anchor", "blocks", "small_blocks"
    )


def _remaining_tile_assignments(
    members: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Assign tiles for all pairs in a split neighbourhood, except within its core (largest) component."""
    component = col("component")
    num_blocks = col("blocks")
    labelled = members.filter(num_blocks > 1).join(components, "id", "left")
    labelled = store(
        labelled.withColumn("component", coalesce(component, "id")), "split-members"
    )
    if labelled.isEmpty():
        return None
    core_fraction = F.max("count") / F.sum("count")
    cores = (
        labelled.groupBy("anchor", num_blocks, component)
        .count()
        .groupBy("anchor", num_blocks)
        .agg(
            max_by(component, "count").alias("core"),
            ceil(num_blocks * core_fraction).alias("core_blocks"),
            ceil(num_blocks * (1 - core_fraction)).alias("stray_blocks"),
        )
    )
    non_core_blocks = col("stray_blocks")
    core_blocks = col("core_blocks")
    cores = store(cores.filter(non_core_blocks > 0).drop("blocks"), "cores")
    if cores.isEmpty():
        return None
    tiles = when(
        component == col("core"),
        _tiles_for_block(
            non_core_blocks + _assign_block(core_blocks, 2), non_core_blocks
        ),
    )
    tiles = tiles.otherwise(
        _tiles_for_block(
            _assign_block(non_core_blocks, 2), non_core_blocks + core_blocks
        )
    )
    return labelled.join(cores, "anchor").withColumn("tiles", tiles)


def find_linked_components(
    members: DataFrame,
    items: DataFrame,
    matcher: Matcher,
    max_block_items: int,
    max_block_weight: int,
    pooled: bool = False,
) -> DataFrame:
    """Return the exact :func:`.components.connected_components` of all links within neighbourhoods.

    ``members`` has an ``id``, an ``anchor`` and a ``weight`` that estimates the item's memory use.
    ``items`` has the ``id`` and the columns the matcher reads. A neighbourhood is split if it has
    more than ``max_block_items`` members or its total weight exceeds ``max_block_weight``.

    A ``pooled`` matcher receives a whole batch of tiles in one list, grouped by tile, and must pair
    only items for which ``get_tile_key`` is equal.
    """
    members = _with_block_counts(members, max_block_items, max_block_weight)
    num_blocks = col("small_blocks")
    # Two independent hash assignments connect a dense cluster; replicating the anchor to every
    # block connects a star graph.
    assigned_blocks = when(
        col("id") == col("anchor"), sequence(lit(0), num_blocks - 1)
    ).otherwise(
        array_distinct(
            array(_assign_block(num_blocks, 0), _assign_block(num_blocks, 1))
        )
    )
    tiles = transform(assigned_blocks, lambda block: _tile_assignment(block, block))
    assignments = members.withColumns({"component": col("id"), "tiles": tiles})
    # Materialise the links: matching and graph contraction in one task would need two Python workers
    # per core. Executors reuse all workers in turn, so each would load the models of every later step.
    links = store(
        _verify_candidates(assignments, items, matcher, True, pooled).drop(
            "similarity"
        ),
        "block-links",
    )
    components = connected_components(links)

    if (assignments := _remaining_tile_assignments(members, components)) is None:
        return components
    extra_links = store(
        _verify_candidates(assignments, items, matcher, True, pooled).drop(
            "similarity"
        ),
        "stray-links",
    )
    return (
        components
        if extra_links.isEmpty()
        else connected_components(components.union(extra_links))
    )


def find_all_links(
    members: DataFrame,
    items: DataFrame,
    matcher: Matcher,
    max_block_items: int,
    max_block_weight: int,
) -> DataFrame:
    """Return the distinct links, with ``left_id`` < ``right_id`` and their ``similarity``.

    The inputs are the same as for :func:`find_linked_components`.
    """
    num_blocks = col("blocks")
    assignments = _with_block_counts(
        members, max_block_items, max_block_weight
    ).withColumns(
        {
            "component": col("id"),
            "tiles": _tiles_for_block(_assign_block(num_blocks, 0), num_blocks),
        }
    )
    return _verify_candidates(assignments, items, matcher, False).distinct()


def with_component_id(
    docs: DataFrame, representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Add to each row the ``component_id`` of the representative (``id``) with the same ``digest``.

    Rows with a null digest are dropped. Large groups of duplicates are salted by ``doc_id``.
    """
    lookup = representatives.select("id", "digest").join(components, "id", "left")
    lookup = lookup.select("digest", coalesce("component", "id").alias("component_id"))
    return salted_left_join(
        docs.filter(col("digest").isNotNull()), lookup, key="digest", row_id="doc_id"
    )
