"""Corpus-wide hash frequencies, shuffled as packed arrays instead of one row per hash.

Each size-bounded shard of the corpus sends one request to each hash bucket, listing its distinct
hashes in that bucket, and receives one byte per hash in response. A hash that occurs in every
document therefore costs one entry per shard instead of becoming a hot key.

There are as many buckets as shards. With millions of both, every request would hold a single hash.
To avoid that, a sender addresses at most ``fan_out`` buckets, and *relays* merge the requests of up
to ``fan_out`` senders and forward them to finer buckets, as in a butterfly network. Responses
follow the same route in reverse.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from prosemill.llm.batches import from_blobs, lengths_to_offsets, to_blobs

REQUEST_SCHEMA = "sender bigint, bucket bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "sender bigint, bucket bigint, levels binary"

_LEVELS_PER_DOUBLING = 6
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class ShuffleRoute:
    """The remaining shuffle ``hops``, each of which splits every bucket into ``fan_out`` parts."""

    fan_out: int
    hops: int
    buckets: int

    @staticmethod
    def for_shards(num_shards: int, max_fan_out: int) -> ShuffleRoute:
        """Return a route to one bucket per shard, minimizing first the hops, then the fan-out."""
        if max_fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        hops = next(n for n in count(1) if max_fan_out**n >= num_shards)
        fan_out = min(math.ceil(num_shards ** (1 / hops)), max_fan_out)
        return ShuffleRoute(fan_out, hops, buckets=fan_out)

    def onward(self) -> ShuffleRoute:
        """Return the route for the requests forwarded by this hop's relays."""
        return ShuffleRoute(self.fan_out, self.hops - 1, self.buckets * self.fan_out)


def build_frequency_requests(
    route: ShuffleRoute, sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack a sender's distinct, ascending 64-bit hashes and their counts into per-bucket requests.

    The upper 32 bits of a hash select the bucket, so the last hop sends only the lower 32 bits.
    """
    shift = np.uint64(32)
    buckets = ((hashes >> shift) * np.uint64(route.buckets) >> shift).astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(starts, len(hashes))
    columns = {
        "sender": pa.repeat(sender, len(starts)),
        "bucket": buckets[starts],
        "keys": to_blobs(
            hashes if route.hops > 1 else hashes.astype(np.uint32), offsets
        ),
        "counts": to_blobs(np.minimum(counts, _MAX_COUNT).astype(np.uint32), offsets),
    }
    return pa.table(columns)


def decode_frequency_levels(answers: pa.Table) -> np.ndarray:
    """Return the frequency level of each hash requested by one sender, in request order.

    Levels are log-scaled frequencies. Only a frequency of one maps to level 0.
    """
    return from_blobs(answers.sort_by("bucket")["levels"], np.uint8)


def _merge_requests(
    questions: pa.Table, key_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the requests' distinct keys, their total counts, and each entry's index into them."""
    keys, key_indices = np.unique(
        from_blobs(questions["keys"], key_dtype), return_inverse=True
    )
    return (
        keys,
        np.bincount(key_indices, from_blobs(questions["counts"], np.uint32)),
        key_indices,
    )


def _build_responses(questions: pa.Table, levels: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(pc.binary_length(questions["counts"]).to_numpy() // 4)
    return questions.select(["sender", "bucket"]).append_column(
        "levels", to_blobs(levels, offsets)
    )


def _count_frequencies(questions: pa.Table) -> pa.Table:
    _, totals, key_indices = _merge_requests(questions, np.uint32)
    levels = np.minimum(np.log2(totals) * _LEVELS_PER_DOUBLING, 255).astype(np.uint8)
    return _build_responses(questions, levels[key_indices])


def _forward_requests(route: ShuffleRoute, questions: pa.Table) -> pa.Table:
    hashes, totals, _ = _merge_requests(questions, np.uint64)
    return build_frequency_requests(route, questions["relay"][0], hashes, totals)


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, key_indices = _merge_requests(questions, np.uint64)
    return _build_responses(questions, decode_frequency_levels(answers)[key_indices])


def resolve_frequency_requests(questions: DataFrame, route: ShuffleRoute) -> DataFrame:
    """Return one row of ``sender``, ``bucket`` and ``levels`` per request.

    Requests come from :func:`build_frequency_requests`. Senders must be numbered from 0, so that
    every relay and bucket receives about as much data as a single sender produces.
    """
    if route.hops == 1:
        return questions.groupBy("bucket").applyInArrow(
            _count_frequencies, _RESPONSE_SCHEMA
        )
    next_route = route.onward()
    relays_per_bucket = route.fan_out ** (route.hops - 1)
    relay_id = col("bucket") * relays_per_bucket + col("sender") % relays_per_bucket
    by_relay = questions.withColumn("relay", relay_id).groupBy("relay")
    responses_df = resolve_frequency_requests(
        by_relay.applyInArrow(
            lambda requests: _forward_requests(next_route, requests), REQUEST_SCHEMA
        ),
        next_route,
    )
    return by_relay.cogroup(responses_df.groupBy("sender")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )
