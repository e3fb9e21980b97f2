"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from prosemill.llm.frames import store


class DisjointSets:
    """Union-find over integers, with the smallest member of each set as its root."""

    def __init__(self):
        self._parents: dict[int, int] = {}

    def find(self, item: int) -> int:
        """Return the root (smallest member) of the item's set."""
        root = item
        while root in self._parents:
            root = self._parents[root]
        while item != root:
            self._parents[item], item = root, self._parents[item]
        return root

    def merge(self, left: int, right: int) -> None:
        """Merge the sets containing the two items."""
        low, high = sorted((self.find(left), self.find(right)))
        if low != high:
            self._parents[high] = low

    def followers(self) -> list[int]:
        """Return all non-root items."""
        return list(self._parents)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into star graphs with the same connectivity."""
    for batch in batches:
        sets = DisjointSets()
        for src, dst in zip(
            *(column.to_numpy().tolist() for column in batch.columns), strict=True
        ):
            sets.merge(src, dst)
        nodes = sets.followers()
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array(map(sets.find, nodes), pa.int64()),
        ]
        yield pa.record_batch(columns, names=["node", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for each connected node except its component's smallest.

    ``edges`` must have two non-null bigint columns. Each iteration contracts edges within each
    task, links a node's parents to the smallest of them, and applies pointer jumping. The number of
    iterations is roughly logarithmic in the graph diameter. A node is the child of at most one edge
    per batch, and Spark's skew join handling splits the join on hot parent keys.
    """
    node, parent, min_parent, grandparent = map(
        col, ("node", "parent", "lowest", "above")
    )
    while True:
        # Sort so that task retries get identical batches: mixing two contractions can lose an edge.
        sorted_edges = edges.toDF("one", "other").sortWithinPartitions("other", "one")
        stars = sorted_edges.mapInArrow(_contract_edges, "node bigint, parent bigint")
        star_edges = stars.repartition("node").distinct()
        star_edges = star_edges.withColumn(
            "lowest", F.min(parent).over(Window.partitionBy(node))
        )
        star_edges = store(star_edges, "component-edges")
        grandparents = star_edges.filter(parent == min_parent).select(
            node.alias("parent"), min_parent.alias("above")
        )
        joined = star_edges.join(grandparents, "parent", "left")
        if not joined.filter((parent != min_parent) | grandparent.isNotNull()).count():
            return star_edges.select(node.alias("id"), parent.alias("component"))
        edges = joined.select(
            when(parent == min_parent, node).otherwise(min_parent),
            coalesce(grandparent, parent),
        )
