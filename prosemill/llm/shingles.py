"""Word shingling and a prefix-filter index of each document's rarest shingles.

Ordering shingles by rarity requires corpus-wide frequencies. Exploding to one row per shingle would
shuffle many times the corpus size, so size-bounded shards of documents send batched requests to
:mod:`.frequencies` instead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from prosemill.llm.batches import lengths_to_offsets
from prosemill.llm.expressions import text_or_empty
from prosemill.llm.frames import store
from prosemill.llm.frequencies import (
    REQUEST_SCHEMA,
    ShuffleRoute,
    resolve_frequency_requests,
    build_frequency_requests,
    decode_frequency_levels,
)
from prosemill.operators.execution import get_target_parallelism

_SHARD_BYTES = 6 << 20
_BYTES_PER_ROW = 64
# At about a million shingles per shard, one shuffle hop handles 50 GB and two hops handle 400 TB.
_FAN_OUT = 8_192
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "group": pa.binary(),
        "centrality": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "text": pa.binary(),
    }
)


@dataclass(frozen=True)
class JaccardRule:
    """Matches sets of ``width``-word shingles whose Jaccard similarity is at least ``percent``."""

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 1 to 100, and width at least 1")

    def overlap_needed(self, size: int, other_size: int) -> int:
        """Return the minimum intersection size for sets of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def prefix_length(self, size: int) -> int:
        """Return the prefix length in which matching sets must overlap, under any global order."""
        return size * (100 - self.percent) // 100 + 1

    def shingles(self, text: bytes) -> list[tuple[bytes, ...]]:
        """Return the word shingles of a text, with A-Z lowercased.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        words = text.lower().split()
        return list(
            zip(*(words[i:] for i in range(min(self.width, len(words)))), strict=False)
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hash of each distinct shingle, in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.width, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for shift in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes += word_hashes[shift : shift + len(hashes)]
        hashes.sort()
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def _hash_shard_shingles(rule: JaccardRule, shard: pa.Table) -> list[np.ndarray]:
    return [rule.hashes(text) for text in shard["text"].to_numpy()]


def _request_shingle_frequencies(
    rule: JaccardRule, route: ShuffleRoute, shard: pa.Table
) -> pa.Table:
    hashes, counts = np.unique(
        np.concatenate(_hash_shard_shingles(rule, shard)), return_counts=True
    )
    return build_frequency_requests(route, shard["shard"][0], hashes, counts)


def _profile_shingle_set(
    rule: JaccardRule, hashes: np.ndarray, levels: np.ndarray
) -> dict:
    size = len(hashes)
    prefix_length = rule.prefix_length(len(hashes))
    num_singletons = size - np.count_nonzero(levels)
    if num_singletons >= min(prefix_length, size):
        return {}
    prefix_indices = np.argsort(levels, kind="stable")[num_singletons:prefix_length]
    prefix = hashes[prefix_indices].view(np.int64)
    group = xxh3_128_digest(prefix.tobytes(), seed=size)
    mean_level = (int(levels[prefix_indices].sum()) << 16) // prefix_length
    return {
        "digest": xxh3_128_digest(hashes.tobytes()),
        "group": group,
        "centrality": mean_level << 32 | int.from_bytes(group[:4]),
        "prefix": prefix,
    }


def _profile_shard(rule: JaccardRule, shard: pa.Table, responses: pa.Table) -> pa.Table:
    shingle_sets = _hash_shard_shingles(rule, shard)
    _, inverse = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    levels = decode_frequency_levels(responses)[inverse]
    levels_by_doc = np.split(
        levels, lengths_to_offsets([len(hashes) for hashes in shingle_sets])[1:-1]
    )
    rows = []
    for row, hashes, doc_levels in zip(
        shard.to_pylist(), shingle_sets, levels_by_doc, strict=True
    ):
        profile = (
            _profile_shingle_set(rule, hashes, doc_levels)
            if row["doc_id"] is not None
            else {}
        )
        text = row["text"] if profile else None
        rows.append(
            {"doc_id": row["doc_id"], "size": len(hashes), "text": text, **profile}
        )
    return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)


def build_prefix_index(
    docs: DataFrame, rule: JaccardRule, fan_out: int = _FAN_OUT
) -> DataFrame:
    """Materialise each row's ``doc_id``, shingle set ``size`` and, if it could match, its profile.

    Shingles are ordered by ascending frequency, then by hash. Those unique to one row sort first
    and cannot match, so ``prefix`` omits them. Most rows are left with no prefix, in which case it
    and the following columns are null:

    - ``digest`` identifies the shingle set, and ``group`` identifies its prefix and size;
    - ``centrality`` is highest for the most frequent prefixes, such as the original of many edits;
    - ``text`` is the text as bytes.

    Hash collisions can only overestimate a frequency, and the order stays consistent across
    documents. ``fan_out`` is the maximum number of lists a shard sends while shingles are counted.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().cast("binary"))
    texts_df = texts_df.toDF("doc_id", "text")
    total_bytes = texts_df.agg(F.sum(length("text") + _BYTES_PER_ROW)).first()[0] or 0
    num_shards = max(
        total_bytes // _SHARD_BYTES + 1, get_target_parallelism(docs.sparkSession)
    )
    shards = texts_df.withColumn("shard", pmod(xxhash64("doc_id"), num_shards)).groupBy(
        "shard"
    )

    route = ShuffleRoute.for_shards(num_shards, fan_out)
    requests_df = shards.applyInArrow(
        lambda shard: _request_shingle_frequencies(rule, route, shard), REQUEST_SCHEMA
    )
    profiles_df = shards.cogroup(
        resolve_frequency_requests(requests_df, route).groupBy("sender")
    ).applyInArrow(
        lambda shard, responses: _profile_shard(rule, shard, responses),
        from_arrow_schema(_PROFILE_SCHEMA),
    )
    return store(profiles_df, "prefix-profiles")
