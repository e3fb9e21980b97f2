import random
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from prosemill.llm.batches import rebatch_by_group
from prosemill.llm.components import connected_components
from prosemill.llm.expressions import count_up_to, prefix_sums
from prosemill.llm.frames import broadcast_if_small, store
from prosemill.llm.training_sample import SampleLimits, sample_texts
from tests.llm.support import make_documents, plan_of, find_connected_components
from tests.support import evaluate_column_function, make_df, collect_rows


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(24)
    edges = [
        *pairwise(rng.sample(range(-200, 200), 400)),
        *((999, n) for n in range(700, 999)),
    ]
    edges += [(rng.randrange(200, 700), rng.randrange(200, 700)) for _ in range(300)]
    expected = find_connected_components(range(-200, 1_000), edges)
    edges_df = make_df(spark, edges, "one bigint, other bigint").repartition(5)
    expected_non_roots = {node: root for node, root in expected.items() if node != root}
    assert dict(collect_rows(connected_components(edges_df))) == expected_non_roots


@pytest.mark.parametrize(
    "ascending", [[], [3], [-(2**63), 0, 3, 3, 7, 8, 9, 2**63 - 1]]
)
def test_binary_search_matches_bisect(spark, ascending):
    values = [-(2**63), -1, 0, 3, 4, 9, 2**63 - 1]
    actual = evaluate_column_function(
        spark, lambda value: count_up_to(ascending, value), values, "bigint"
    )
    assert actual == [bisect_right(ascending, value) for value in values]


def test_prefix_sums_match_accumulate_at_every_length(spark):
    def compute_prefix_sums(size):
        return prefix_sums(F.slice(sequence(lit(1), lit(40)), 1, size))

    expected = [list(accumulate(range(1, size + 1))) for size in range(40)]
    assert (
        evaluate_column_function(spark, compute_prefix_sums, list(range(40)), "int")
        == expected
    )


def test_rebatch_merges_groups_that_span_batches():
    keys = [None, None, None, "a", "b", "b", "b", "b", "b", "c"]
    batches = pa.table({"key": keys}).to_batches(max_chunksize=2)
    group_sizes = [
        Counter(groups).values() for _, groups in rebatch_by_group(batches, ["key"])
    ]
    assert [
        size for batch_group_sizes in group_sizes for size in batch_group_sizes
    ] == [3, 1, 5, 1]


def test_training_sample_is_bounded_balanced_and_independent_of_ids_and_order(spark):
    texts = (
        [f"text {number:04}" for number in range(2_000)]
        + ["copy"] * 1_000
        + ["x" * 5_000]
    )
    docs = make_documents(
        spark, texts, lang=["rare"] * 20 + [None] * 80 + ["common"] * 2_901
    )

    def sample(df, text_bytes=10_000):
        sampled_texts, labels = sample_texts(
            df, col("lang"), SampleLimits(100, text_bytes)
        )
        return dict(zip(sampled_texts.to_pylist(), labels, strict=True))

    assert Counter(sample(docs).values()) == {"rare": 20, "common": 80}
    assert list(sample(docs.repartition(7).drop("doc_id"))) == list(sample(docs))
    assert 290 < len("".join(sample(docs, text_bytes=300))) <= 300


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_table_is_broadcast_only_within_size_limit(spark, limit, is_broadcast):
    lookup_df = broadcast_if_small(store(spark.range(100), "trial"), limit)
    assert (
        "Broadcast" in plan_of(spark.range(9).join(lookup_df, "id"))
    ) == is_broadcast
