import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from prosemill.operators import ordering
from prosemill.operators.joins import salted_left_join
from prosemill.operators.subsets import assign_subsets, with_subset_file_count
from tests.support import make_df, collect_rows


@pytest.fixture(scope="module")
def skewed():
    """Return sorted rows with one hot key large enough to span every range partition."""
    rng = random.Random(6)
    return sorted(
        (rng.choice(["m"] * 30 + list("abyz")), number) for number in range(3_000)
    )


def make_shuffled_df(spark, rows):
    return make_df(
        spark, random.Random(7).sample(rows, len(rows)), "name string, number int"
    )


def test_positions_match_global_sort_order(spark, skewed):
    numbered_df = ordering.with_position(
        make_shuffled_df(spark, skewed), ["name", "number"], start=10
    )
    assert collect_rows(numbered_df) == [
        (*row, position) for position, row in enumerate(skewed, start=10)
    ]


def test_ranks_continue_across_partitions(spark, skewed):
    ranked_df = ordering.with_rank(
        make_shuffled_df(spark, skewed), order=["number"], group=["name"]
    )
    groups = groupby(skewed, key=lambda row: row[0])
    assert collect_rows(ranked_df) == [
        (*row, rank) for _, rows in groups for rank, row in enumerate(rows)
    ]


def test_previous_row_crosses_partition_boundaries(spark, skewed):
    lagged_df = ordering.with_previous_row(
        make_shuffled_df(spark, skewed), order=["number"], group=["name"]
    )
    expected = [
        (*row, previous[1] if previous[0] == row[0] else None)
        for previous, row in zip([(None, None), *skewed], skewed)
    ]
    assert collect_rows(lagged_df, "name", "number", "previous.number") == expected


@pytest.mark.parametrize(
    ("offset", "count"), [(0, 5), (7, 0), (998, 2), (998, 3), (2_998, 5)]
)
def test_paginate_below_and_above_top_k_limit(spark, skewed, offset, count):
    page_df = ordering.paginate(
        make_shuffled_df(spark, skewed), "number", ["number"], count, offset
    )
    expected = range(3_000)[offset : offset + count]
    assert collect_rows(page_df, "number", "position") == list(zip(expected, expected))


def test_sample_depends_on_seed_and_keys_only(spark, skewed):
    def sample_rows(rows, size, seed):
        return collect_rows(
            ordering.sample_exactly(make_shuffled_df(spark, rows), size, "number", seed)
        )

    baseline = sample_rows(skewed, 25, seed=1)
    assert len(set(baseline)) == 25 and set(baseline) <= set(skewed)
    assert sample_rows(skewed[::-1], 25, seed=1) == baseline
    assert sample_rows(skewed, 25, seed=2) != baseline
    assert sample_rows(skewed[:9], 25, seed=1) == skewed[:9]


def test_sample_is_uniform_over_keys(spark):
    sampled_rows = collect_rows(
        ordering.sample_exactly(spark.range(20_000), 2_000, "id")
    )
    decile_counts = Counter(number // 2_000 for (number,) in sampled_rows)
    assert all(150 <= decile_counts[decile] <= 250 for decile in range(10))


@pytest.mark.parametrize(("files", "sizes"), [(0, []), (3, [3]), (7, [3, 3, 1])])
def test_only_last_subset_can_be_partial(spark, files, sizes):
    assigned_df = with_subset_file_count(
        assign_subsets(spark.range(files), 3, key="id"), 3
    )
    expected = [
        (subset_id, size)
        for subset_id, size in enumerate(sizes, start=1)
        for _ in range(size)
    ]
    assert collect_rows(assigned_df, "subset_id", "subset_files") == expected


def test_salted_join_matches_left_join_and_spreads_hot_and_null_keys(spark, skewed):
    left_df = make_shuffled_df(
        spark, skewed + [(None, number) for number in range(3_000, 4_000)]
    )
    lookup_df = make_df(
        spark, [("m", 1), ("a", 2), ("unused", 3), (None, 4)], "name string, value int"
    )
    joined_df = salted_left_join(left_df, lookup_df, key="name", row_id="number")
    assert collect_rows(joined_df) == collect_rows(
        left_df.join(lookup_df, "name", "left")
    )

    partition_counts = Counter(
        collect_rows(joined_df.select("name", spark_partition_id()))
    )
    for key in ("m", None):
        sizes = [size for (name, _), size in partition_counts.items() if name == key]
        assert max(sizes) < 0.7 * sum(sizes)
