"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros et al., 2012).

1. Build a prefix of each document's rarest shingles. Similar documents share at least one of them.
2. Deduplicate identical shingle sets, then group sets that have the same prefix and size.
3. Index only the groups, and apply the prefix, length and position filters to pairs of groups.
4. Expand each candidate group pair into member pairs, and verify them on the full shingle sets.

Steps 3 and 4 run in the bounded tiles of :mod:`.neighbourhoods`, so pairs are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, count, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, max_by, min_by, posexplode, struct

from prosemill.llm.expressions import int_div
from prosemill.llm.frames import row_hash, store
from prosemill.llm.neighbourhoods import (
    PairFilter,
    find_all_links,
    find_linked_components,
    with_component_id,
)
from prosemill.llm.shingles import JaccardRule, build_prefix_index

NEAR_DUPLICATE_RULE = JaccardRule(percent=80, width=5)

_BLOCK_SETS = 64
_BLOCK_SHINGLES = 250_000


class SimilarPairs(NamedTuple):
    """Matching pairs of representatives, and the mapping from documents to representatives."""

    links: DataFrame
    membership: DataFrame


def _candidate_group_pairs(
    rule: JaccardRule, groups: list[tuple[int, tuple]]
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of ``(size, prefix)`` groups that may match. Groups must be size-sorted."""
    inverted_index = defaultdict(list)
    max_overlap = [
        size - rule.prefix_length(size) + len(prefix) for size, prefix in groups
    ]
    for left, (size, prefix) in enumerate(groups):
        for right in sorted(
            {left}.union(*(inverted_index.get(shingle, ()) for shingle in prefix))
        ):
            if min(max_overlap[left], max_overlap[right]) >= rule.overlap_needed(
                size, groups[right][0]
            ):
                yield left, right
        # Later groups are at least as large, so indexing a shorter prefix is sufficient.
        for shingle in prefix[
            : max(0, max_overlap[left] - rule.overlap_needed(size, size) + 1)
        ]:
            inverted_index[shingle].append(left)


def _match(
    rule: JaccardRule, sets: list[dict], wanted: PairFilter
) -> Iterator[tuple[int, int, float]]:
    shingle_ids, id_counter = {}, count()

    @cache
    def get_shingles(i: int) -> set[int]:
        return set(
            map(shingle_ids.setdefault, rule.shingles(sets[i]["text"]), id_counter)
        )

    members_by_group = defaultdict(list)
    for i, row in enumerate(sets):
        members_by_group[row["size"], tuple(row["prefix"])].append(i)
    groups, members = zip(*sorted(members_by_group.items()), strict=True)
    for left, right in _candidate_group_pairs(rule, groups):
        left_members = members[left]
        right_members = members[right]
        for i, j in (
            combinations(left_members, 2)
            if left == right
            else product(left_members, right_members)
        ):
            if wanted(i, j):
                intersection_size = len(get_shingles(i) & get_shingles(j))
                union_size = (
                    len(get_shingles(i)) + len(get_shingles(j)) - intersection_size
                )
                if 100 * intersection_size >= rule.percent * union_size:
                    yield i, j, intersection_size / union_size


def _deduplicate_sets(profiles_df: DataFrame) -> DataFrame:
    first_values = (
        first(name).alias(name)
        for name in ("size", "group", "centrality", "prefix", "text")
    )
    by_digest = profiles_df.filter(col("digest").isNotNull()).groupBy("digest")
    return store(
        by_digest.agg(F.min("doc_id").alias("id"), *first_values), "distinct-sets"
    )


def _build_candidate_buckets(sets: DataFrame, rule: JaccardRule) -> DataFrame:
    """Return each set's ``id`` and ``weight`` once per ``anchor`` of its unpruned prefix shingles."""
    first_values = (
        first(name).alias(name) for name in ("size", "centrality", "prefix")
    )
    groups_df = sets.groupBy("group").agg(
        F.min("id").alias("id"), F.count("*").alias("sets"), *first_values
    )
    postings_df = groups_df.select("*", posexplode("prefix").alias("place", "shingle"))

    # Position filter: if this is the first shingle that two sets share, any further overlap must
    # come from later shingles. That gives an upper bound on the size of the other set.
    size = col("size")
    suffix_length = size - int_div(size * (100 - rule.percent), lit(100)) - 1
    max_overlap = suffix_length + F.size("prefix") - col("place")
    max_match_size = (
        int_div(max_overlap * (100 + rule.percent), lit(rule.percent)) - size
    )
    postings_df = postings_df.withColumn("reach", max_match_size).drop("prefix")

    anchors_df = postings_df.groupBy("shingle").agg(
        max_by("id", "centrality").alias("anchor"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.sum("sets").alias("holders"),
    )
    anchors_df = store(anchors_df.filter(col("holders") > 1), "prefix-anchors")
    group_anchors_df = (
        postings_df.join(anchors_df, "shingle")
        .filter((col("reach") >= col("least_size")) & (col("most_reach") >= size))
        .select("group", "anchor")
        .distinct()
    )
    return sets.join(group_anchors_df, "group").select(
        "id", "anchor", size.alias("weight")
    )


def _build_search_args(sets: DataFrame, rule: JaccardRule, block_sets: int) -> tuple:
    items_df = sets.select("id", "size", "prefix", "text")
    return (
        _build_candidate_buckets(sets, rule),
        items_df,
        partial(_match, rule),
        block_sets,
        _BLOCK_SHINGLES,
    )


def cluster_by_jaccard(
    docs: DataFrame,
    rule: JaccardRule = NEAR_DUPLICATE_RULE,
    block_sets: int = _BLOCK_SETS,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    cluster. Clustering is exact. Verification is skipped only for pairs already known to be
    connected, so the cost of a large cluster of near duplicates is roughly linear in its size.
    ``block_sets`` affects only the execution plan.

    Null, empty and blank texts have no shingles and match nothing. Long texts are not truncated.
    The ``rule.percent`` threshold is inclusive. Duplicate rows each get a result, and rows that
    share an id are treated as one document that can match through any of its texts. A row with a
    null id matches nothing and has a null component. Empty input yields empty output. Other columns
    are ignored, regardless of their names.
    """
    profiles_df = build_prefix_index(docs, rule)
    sets = _deduplicate_sets(profiles_df)
    components = find_linked_components(*_build_search_args(sets, rule, block_sets))
    doc_stats_df = profiles_df.select(
        "doc_id", col("size").alias("n_shingles"), "digest"
    )
    singletons_df = doc_stats_df.filter(col("digest").isNull()).withColumn(
        "component_id", col("doc_id")
    )
    return singletons_df.unionByName(
        with_component_id(doc_stats_df, sets, components)
    ).drop("digest")


def find_similar_pairs(
    docs: DataFrame,
    rule: JaccardRule = NEAR_DUPLICATE_RULE,
    block_sets: int = _BLOCK_SETS,
) -> SimilarPairs:
    """Return all matching pairs. Edge cases are handled as in :func:`cluster_by_jaccard`.

    ``membership`` maps each ``doc_id`` to its ``representative_id``, the smallest id with the same
    shingle set. ``links`` has ``left_id``, ``right_id`` and ``similarity`` for every matching pair
    of representatives, so a cluster of n distinct near duplicates can produce n² / 2 rows.
    """
    profiles_df = build_prefix_index(docs, rule)
    sets = _deduplicate_sets(profiles_df)
    singletons_df = profiles_df.filter(col("digest").isNull()).select(
        "doc_id", "doc_id"
    )
    set_members_df = profiles_df.join(sets.select("digest", "id"), "digest").select(
        "doc_id", "id"
    )
    membership_df = set_members_df.union(singletons_df).toDF(
        "doc_id", "representative_id"
    )
    return SimilarPairs(
        find_all_links(*_build_search_args(sets, rule, block_sets)), membership_df
    )


def deduplicate_by_cluster(docs: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id. Rows with a null id are all kept.

    Only ids with rows to remove are joined to the documents. If a retained id has several rows,
    partial aggregation picks one per task first, so they are never all shuffled to one partition.
    """
    doc_id = col("doc_id")
    is_retained = col("stays")
    id_stats = clusters_df.filter(doc_id.isNotNull()).groupBy(doc_id)
    id_stats = id_stats.agg(
        (F.min("component_id") == doc_id).alias("stays"), F.count("*").alias("rows")
    )
    duplicate_ids_df = store(
        id_stats.filter(~is_retained | (col("rows") > 1)), "ids-that-lose-rows"
    )

    non_null_id_df = docs.filter(doc_id.isNotNull())
    retained_df = docs.filter(doc_id.isNull()).unionByName(
        non_null_id_df.join(duplicate_ids_df, "doc_id", "left_anti")
    )
    if duplicate_ids_df.filter(is_retained).isEmpty():
        return retained_df
    repeated_df = non_null_id_df.join(
        duplicate_ids_df.filter(is_retained), "doc_id", "left_semi"
    )
    deduplicated_df = repeated_df.groupBy(doc_id).agg(
        min_by(struct("*"), row_hash()).alias("row")
    )
    return retained_df.unionByName(deduplicated_df.select("row.*"))
