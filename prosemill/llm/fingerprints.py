"""Document fingerprints that approximate edit distance, and near-duplicate detection using them.

A fingerprint samples the text's :mod:`.edit_embedding`. Texts that match on a whole band of samples
are candidate pairs, and a pair is a near-duplicate if its exact edit distance is small. Many
scattered edits keep the embedding's random walks misaligned, so texts that share an n-gram band
(see :mod:`.gram_bands`) are also candidates. Word shingling misses near-duplicates that have a typo
every few words, whereas this method counts each typo only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    length,
    lit,
    lpad,
    sequence,
    sha2,
    size,
    substring,
    unhex,
    xxhash64,
)

from prosemill.llm.batches import to_blobs
from prosemill.llm.edit_embedding import EditEmbedding, edit_distances
from prosemill.llm.expressions import text_or_empty
from prosemill.llm.frames import store
from prosemill.llm.gram_bands import BANDS, ngram_band_keys
from prosemill.llm.neighbourhoods import (
    PairFilter,
    find_linked_components,
    get_tile_key,
    with_component_id,
)

DEFAULT_EMBEDDING = EditEmbedding()
MAX_EDIT_PERCENT = 5

_BLOCK_TEXTS = 64
_BLOCK_CHARACTERS = 8 << 20
_CANDIDATES_PER_BATCH = 64


def fingerprint(
    text: Column | str, embedding: EditEmbedding = DEFAULT_EMBEDDING
) -> Column:
    """Compute a binary fingerprint of the entire text, regardless of length.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    value. Null is treated as empty text, whose fingerprint is all zeros.
    """

    def compute_fingerprints(texts):
        return _fingerprints_to_binary(
            embedding.fingerprints(texts.to_numpy(zero_copy_only=False))
        )

    return arrow_udf(compute_fingerprints, "binary")(text_or_empty(text))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples: 1 for identical texts, near 0 for chance matches."""
    positions = sequence(lit(1), length(left))
    matches = F.filter(
        positions, lambda i: substring(left, i, 1) == substring(right, i, 1)
    )
    return size(matches) / length(left)


def band_keys(prints: Column, embedding: EditEmbedding = DEFAULT_EMBEDDING) -> Column:
    """Hash each band of the fingerprints in ``prints``."""
    starts = range(1, embedding.size, embedding.band_size)
    return array(
        *(xxhash64(lit(i), prints.substr(i, embedding.band_size)) for i in starts)
    )


def candidate_keys(
    text: Column | str,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
) -> Column:
    """Return the text's n-gram and fingerprint band keys. Texts that share a key are compared."""

    def compute_ngram_keys(texts):
        keys = np.empty((len(texts), BANDS), np.int64)
        for row, value in enumerate(texts):
            keys[row] = ngram_band_keys(value.as_py(), max_edit_percent)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1) * BANDS, keys.ravel())

    ngram_keys = arrow_udf(compute_ngram_keys, "array<bigint>")(text_or_empty(text))
    return concat(ngram_keys, band_keys(fingerprint(text, embedding), embedding))


def compare(
    left: Column | str,
    right: Column | str,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
) -> Column:
    """Return a struct of each text's :func:`fingerprint` (``one``, ``other``) and ``is_near_copy``.

    ``is_near_copy`` is true if the edit distance is at most ``max_edit_percent`` percent of the
    longer text's length. Every pair is verified.
    """

    def compare_batch(left_texts, right_texts):
        texts = [
            side.to_numpy(zero_copy_only=False) for side in (left_texts, right_texts)
        ]
        fingerprints = [embedding.fingerprints(side) for side in texts]
        is_near_copy = [
            score is not None
            for score in _compute_edit_similarities(zip(*texts), max_edit_percent)
        ]
        columns = [
            *map(_fingerprints_to_binary, fingerprints),
            pa.array(is_near_copy, pa.bool_()),
        ]
        return pa.StructArray.from_arrays(columns, ["one", "other", "is_near_copy"])

    compare_udf = arrow_udf(
        compare_batch, "one binary, other binary, is_near_copy boolean"
    )
    return compare_udf(text_or_empty(left), text_or_empty(right))


def _fingerprints_to_binary(prints: np.ndarray) -> pa.Array:
    return to_blobs(prints.ravel(), np.arange(len(prints) + 1) * prints.shape[1])


def _compute_edit_similarities(
    pairs: Iterable[tuple[str, str]], max_edit_percent: int
) -> list[float | None]:
    """Return ``1 - distance / max_len`` for each pair, or ``None`` if it exceeds the edit limit."""
    with_lengths = [
        (left, right, max(len(left), len(right), 1)) for left, right in pairs
    ]
    with_limits = [
        (left, right, max_len * max_edit_percent // 100)
        for left, right, max_len in with_lengths
    ]
    return [
        None if distance is None else 1 - distance / max_len
        for distance, (_, _, max_len) in zip(
            edit_distances(with_limits), with_lengths, strict=True
        )
    ]


def _pack_bands() -> Column:
    """Pack a group's bands and anchors into one blob, which Python reads much faster than structs."""
    hex_digits = concat(*(lpad(F.hex(name), 16, "0") for name in ("band", "anchor")))
    return unhex(array_join(collect_list(hex_digits), ""))


def _iter_set_bits(mask: int, offset: int) -> Iterator[int]:
    """Yield the index of each set bit in ``mask``, plus ``offset``."""
    while mask:
        yield offset + (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _iter_earlier_candidates(items: list[dict]) -> Iterator[Iterator[int]]:
    """Yield each item's earlier candidates, emitting a pair only for its smallest shared anchor."""
    buckets, tile_start = defaultdict(int), 0
    for i, item in enumerate(items):
        if get_tile_key(item) != get_tile_key(items[i - 1]):
            buckets, tile_start = defaultdict(int), i
        bands, anchors = np.frombuffer(item["bands"], ">i8").reshape(-1, 2).T
        item_bit = 1 << (i - tile_start)
        collision_masks = []
        for band_mask in (anchors == item["anchor"], anchors < item["anchor"]):
            collisions = 0
            for band in bands[band_mask].tolist():
                collisions |= buckets[band]
                buckets[band] |= item_bit
            collision_masks.append(collisions)
        same_anchor_mask, lower_anchor_mask = collision_masks
        yield _iter_set_bits(same_anchor_mask & ~lower_anchor_mask, tile_start)


def _match(
    max_edit_percent: int, items: list[dict], wanted: PairFilter
) -> Iterator[tuple[int, int, float]]:
    """Verify candidates in growing batches, so that earlier matches let later batches skip pairs."""
    candidates = [
        filter(partial(wanted, i), indices)
        for i, indices in enumerate(_iter_earlier_candidates(items))
    ]
    pairs_per_item = 1
    while pairs := [
        (i, j)
        for i, indices in enumerate(candidates)
        for j in islice(indices, pairs_per_item)
    ]:
        texts = ((items[i]["text"], items[j]["text"]) for i, j in pairs)
        for (i, j), similarity in zip(
            pairs, _compute_edit_similarities(texts, max_edit_percent), strict=True
        ):
            if similarity is not None and wanted(i, j):
                yield i, j, similarity
        pairs_per_item = min(4 * pairs_per_item, _CANDIDATES_PER_BATCH)


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edit_percent: int = MAX_EDIT_PERCENT,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
    block_texts: int = _BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its near-duplicate cluster.

    Verification rules out false positives, and bucket sizes are not capped. A true match is missed
    if its texts share no band. At any text length, the false negative rate is about 1% for pairs
    with the maximum allowed edits in worst-case positions, and much lower otherwise.

    Identical texts share a cluster, as do all null and empty texts. Duplicate rows are preserved.
    A row with a null id matches nothing and gets a null component. Empty input produces empty
    output. Other columns are ignored, regardless of their names.
    """
    doc_id = col("doc_id")
    texts = docs.select(doc_id.cast("bigint"), text_or_empty()).toDF("doc_id", "text")
    hashed_docs = texts.filter(doc_id.isNotNull()).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    agg_exprs = F.min(doc_id).alias("id"), first("text").alias("text")
    distinct_texts = hashed_docs.groupBy("digest").agg(*agg_exprs)
    bands = candidate_keys("text", max_edit_percent, embedding)
    distinct_texts = store(distinct_texts.withColumn("bands", bands), "prints")

    postings = distinct_texts.select("id", length("text").alias("weight"), "bands")
    postings = postings.select("id", "weight", explode("bands").alias("band"))
    anchors = postings.groupBy("band").agg(
        F.min("id").alias("anchor"), count("*").alias("texts")
    )
    anchors = store(anchors.filter(col("texts") > 1), "band-anchors")
    shared_bands = store(postings.join(anchors, "band").drop("texts"), "shared-bands")
    members = shared_bands.select("id", "anchor", "weight").distinct()

    packed_bands = shared_bands.groupBy("id").agg(_pack_bands().alias("bands"))
    items = distinct_texts.select("id", "text").join(packed_bands.hint("merge"), "id")
    matcher = partial(_match, max_edit_percent)
    components = find_linked_components(
        members, items, matcher, block_texts, _BLOCK_CHARACTERS, pooled=True
    )
    clustered = with_component_id(
        hashed_docs.drop("text"), distinct_texts, components
    ).drop("digest")
    return clustered.union(texts.filter(doc_id.isNull()).select(doc_id, doc_id))
