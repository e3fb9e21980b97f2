import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from prosemill.llm import mixing
from tests.llm.support import (
    make_documents,
    compute_max_partition_share,
    make_edge_case_documents,
)
from tests.support import make_df, collect_rows


def compute_targets(spark, sizes, weighting, budget):
    sources_df = make_df(
        spark, list(sizes.items()), "source string, source_size bigint"
    )
    return dict(
        collect_rows(
            mixing.with_source_targets(weighting(sources_df), budget, 2),
            "source",
            "target",
        )
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {None: 500, "é": 90, "a": 400, "Z": 10}
    # Z is capped immediately; é is capped only after receiving its share of Z's excess.
    expected = {"Z": 20, "a": 100, "é": 180, None: 300}
    weighting = mixing.cyclic_weights([3, 1, 2])
    assert compute_targets(spark, sizes, weighting, 0.6) == pytest.approx(expected)


def test_leftover_budget_is_unused_when_all_weighted_sources_are_capped(spark):
    weighting = mixing.named_weights({"a": 1, None: 5})
    assert compute_targets(spark, {"a": 3, "b": 90, None: 0}, weighting, 1) == {
        "a": 6,
        "b": 0,
        None: 0,
    }


def test_dependent_rounding_preserves_node_totals_and_expected_values():
    rng = np.random.default_rng(5)
    nodes = [0, 0, 0, 0, 1, 1]
    sizes = np.array([50, 7, 7, 1, 3, 20])
    shares = np.array([0.3, 0.5, 0.5, 0.9, 0.1, 0.6])
    draws = rng.random((9_000, 6))
    trials = np.array(
        [
            mixing.round_shares_by_node(nodes, shares, sizes, trial_draws)
            for trial_draws in draws
        ]
    )
    for node in (slice(0, 4), slice(4, 6)):
        assert np.allclose(trials[:, node] @ sizes[node], shares[node] @ sizes[node])
        assert (trials[:, node] % 1 > 0).sum(axis=1).max() == 1
    assert np.allclose(trials.mean(axis=0), shares, atol=0.02)


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(6)
    sources = rng.choices(["hot", "warm", "rare", None], [60, 30, 2, 8], k=1_500)
    docs = make_documents(
        spark, ["w " * rng.randint(1, 40) for _ in sources], source=sources
    )

    def build_plan(df, seed=0):
        return mixing.plan_mix(
            df, mixing.cyclic_weights([3, 1, 2]), fan_in=12, seed=seed
        )

    plan_df = build_plan(docs)
    for row in (
        plan_df.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    ):
        assert abs(row.taken - row.target) <= 20
    assert plan_df.filter(
        "abs(copies - target / source_size) >= 1 OR copies > 2"
    ).isEmpty()
    assert len(collect_rows(plan_df)) == 1_500
    assert (
        collect_rows(build_plan(docs.repartition(7)))
        == collect_rows(plan_df)
        != collect_rows(build_plan(docs, seed=1))
    )
    expected_copies = Counter(
        {
            (doc_id,): copies
            for doc_id, copies in collect_rows(plan_df, "doc_id", "copies")
        }
    )
    assert (
        Counter(collect_rows(mixing.apply_mix(docs, plan_df), "doc_id"))
        == expected_copies
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_id_does_not_skew_tree_nodes_or_partitions(spark, monkeypatch, hot_id):
    max_node_sizes = []
    original_round_shares = mixing._round_shares

    def spy_round_shares(df, *args):
        max_node_sizes.append(df.groupBy("node").count().agg(F.max("count")).first()[0])
        return original_round_shares(df, *args)

    monkeypatch.setattr(mixing, "_round_shares", spy_round_shares)
    docs = make_documents(spark, ["two words"] * 3_000)
    docs = docs.withColumn(
        "doc_id", when(docs.doc_id < 2_400, hot_id).otherwise(docs.doc_id)
    )
    plan_df = mixing.plan_mix(docs, mixing.cyclic_weights([1]), budget=1.5, fan_in=60)
    assert max_node_sizes[0] < 120 and compute_max_partition_share(plan_df) < 0.5
    copies = Counter(
        doc_id for (doc_id,) in collect_rows(mixing.apply_mix(docs, plan_df), "doc_id")
    )
    assert copies == dict(collect_rows(plan_df.groupBy("doc_id").sum("copies")))
    assert copies.total() == 4_500 and abs(copies[hot_id] - 3_600) < 50


def test_edge_case_rows_each_count_as_a_document(spark):
    docs = make_edge_case_documents(spark)
    uniform_weighting = mixing.cyclic_weights([1])
    plan_df = mixing.plan_mix(docs, uniform_weighting, budget=2)
    assert collect_rows(plan_df, "doc_id", "size", "copies") == [
        *[(doc_id, 0, 0) for doc_id in (1, 2, 3)],
        *[(4, 4, 2), (4, 4, 2), (5, 150_000, 2), (6, 4, 2), (None, 5, 2)],
    ]
    mixed_df = mixing.apply_mix(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        4: 4,
        5: 2,
        6: 2,
        None: 2,
    }
    assert mixing.plan_mix(docs.limit(0), uniform_weighting).count() == 0
