"""MinHash LSH blocking keys for near duplicates, regardless of text length or edit positions.

A text is treated as circular, so it has as many character n-grams as characters, and one edit
changes at most n of them. With n chosen so that the allowed edits change at most 40%, two near
duplicates have a multiset Jaccard similarity of at least 3/7. In the worst case, they then match on
a band of four MinHash values with a probability of about 3.4%, and on at least one of 128 bands
with about 99%. Randomly placed edits overlap in the n-grams they change, which raises that to
99.9%.
"""

from __future__ import annotations

import math

import numpy as np

from prosemill.llm.edit_embedding import to_code_points, splitmix64

BANDS = 128
BAND_SIZE = 4

_MAX_CHANGED_NGRAM_PERCENT = 40
_MAX_NGRAM_SIZE = 16
# Length bucket width, as a multiple of the maximum log-length difference between near duplicates.
_LENGTH_BUCKET_WIDTH = 5
_NUM_SAMPLES = BANDS * BAND_SIZE
_DRAWS_PER_BATCH = 8 * _NUM_SAMPLES
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max


def _hash_ngram_occurrences(text: str, ngram_size: int) -> np.ndarray:
    """Hash each n-gram with its occurrence index, so that repeated n-grams get distinct hashes."""
    code_points = to_code_points(
        text + (text[:ngram_size] * ngram_size)[: ngram_size - 1]
    ).astype(np.uint64)
    hashes = np.zeros(len(text), np.uint64)
    for offset in range(ngram_size):
        hashes += code_points[offset : offset + len(text)]
        hashes *= _HASH_MULTIPLIER
    hashes.sort()
    indices = np.arange(1, len(text), dtype=np.uint64)
    hashes[1:] += indices - np.maximum.accumulate(indices * (hashes[1:] != hashes[:-1]))
    return splitmix64(hashes)


def _compute_minhash(ngram_hashes: np.ndarray) -> np.ndarray:
    """Hash all n-grams into bins in rounds until no bin is empty, and return each bin's minimum.

    This is the sketch of Dahlgaard, Knudsen and Thorup (2017). Earlier rounds take precedence, and
    a long text needs only one round.
    """
    signature = np.full(_NUM_SAMPLES, _EMPTY_BIN, np.uint64)
    rounds = np.arange(-(-_DRAWS_PER_BATCH // len(ngram_hashes)), dtype=np.uint64)[
        :, None
    ]
    while signature.max() == _EMPTY_BIN:
        draws = splitmix64(ngram_hashes + rounds)
        bins = ((draws & 0xFFFFFF) * _NUM_SAMPLES >> 24).view(np.int64)
        np.minimum.at(signature, bins.ravel(), (rounds << 40 | draws >> 24).ravel())
        rounds += len(rounds)
    return signature


def ngram_band_keys(text: str, max_edit_percent: int) -> np.ndarray:
    """Return one 64-bit blocking key per band. Texts of very different lengths share no keys.

    Length bucket boundaries are staggered across bands, so near duplicates fall into different
    length buckets in only a few bands.
    """
    text = text or "\0"
    edit_percent = min(max(max_edit_percent, 1), 99)
    ngram_size = min(
        max(_MAX_CHANGED_NGRAM_PERCENT // edit_percent, 1), _MAX_NGRAM_SIZE
    )
    bands = _compute_minhash(_hash_ngram_occurrences(text, ngram_size)).reshape(
        BANDS, BAND_SIZE
    )
    bucket_width = -_LENGTH_BUCKET_WIDTH * math.log1p(-edit_percent / 100)
    length_buckets = (
        math.log(len(text)) / bucket_width + np.arange(BANDS) / BANDS
    ).astype(np.uint64)
    return splitmix64(bands.sum(axis=1) + length_buckets).view(np.int64)
