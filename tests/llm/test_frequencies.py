import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from prosemill.llm.frequencies import (
    REQUEST_SCHEMA,
    ShuffleRoute,
    resolve_frequency_requests,
    build_frequency_requests,
    decode_frequency_levels,
)
from prosemill.llm.shingles import JaccardRule, build_prefix_index
from tests.llm.support import make_documents, generate_prose
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("shards", "fan_out", "hops"),
    [(1, 1, 1), (8_192, 8_192, 1), (8_193, 91, 2), (2**24, 4_096, 2)],
)
def test_shuffle_route_minimizes_hops(shards, fan_out, hops):
    assert ShuffleRoute.for_shards(shards, 8_192) == ShuffleRoute(
        fan_out, hops, buckets=fan_out
    )


@pytest.mark.parametrize(("max_fan_out", "hops"), [(25, 1), (5, 2), (3, 3)])
def test_frequency_levels_match_local_counts(spark, max_fan_out, hops):
    rng = random.Random(31)
    route = ShuffleRoute.for_shards(25, max_fan_out)
    hash_pool = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3_000))]
    shards = [
        Counter([*hash_pool[:2], *rng.choices(hash_pool, k=200)]) for _ in range(24)
    ] + [Counter()]
    totals = sum(shards, Counter())

    def build_requests(sender, counts):
        hashes = np.array(list(counts.elements()), np.uint64)
        return build_frequency_requests(
            route, pa.scalar(sender), *np.unique(hashes, return_counts=True)
        )

    requests = [build_requests(sender, counts) for sender, counts in enumerate(shards)]
    assert route.hops == hops and max(map(len, requests)) <= max_fan_out
    responses = resolve_frequency_requests(
        spark.createDataFrame(pa.concat_tables(requests), REQUEST_SCHEMA), route
    ).toArrow()
    for sender, counts in enumerate(shards):
        levels = decode_frequency_levels(responses.filter(pc.field("sender") == sender))
        assert levels.tolist() == [
            int(6 * math.log2(totals[key])) for key in sorted(counts)
        ]


def test_multi_hop_shuffle_does_not_change_prefix_index(spark):
    rng = random.Random(32)
    passages = [generate_prose(rng, 60) for _ in range(10)]
    docs = make_documents(
        spark,
        [
            None,
            *(f"{rng.choice(passages)} {generate_prose(rng, 3)}" for _ in range(80)),
        ],
    )
    single_hop_df, multi_hop_df = (
        build_prefix_index(docs, JaccardRule(), fan_out) for fan_out in (100, 2)
    )
    assert collect_rows(multi_hop_df) == collect_rows(single_hop_df)
    assert single_hop_df.filter("prefix IS NOT NULL").count() == 80
