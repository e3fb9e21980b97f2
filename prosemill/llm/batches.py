"""Arrow and NumPy helpers for processing batches within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size, regardless of Spark's batch size.
CHUNK_BYTES = 8 << 20

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or one oversized item.

    Arrow's memory pool retains freed memory, and Python workers are reused across tasks. Unused
    memory is released after each slice so that it does not accumulate across a job's operators.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        pa.default_memory_pool().release_unused()
        start = end


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split non-null texts into chunks of about ``limit`` bytes using :func:`chunk_by_size`."""
    return (
        texts[chunk]
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy() + 1, limit)
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array containing the raw bytes of each segment of the values."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the blobs and decode them as a flat array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch input sorted by ``keys`` on group boundaries, yielding tables and per-row group ids.

    This handles many small groups per call, whereas ``applyInArrow`` needs a round trip per group.
    """
    remainder = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else ()), batch]
        )
        codes = [
            table[key].combine_chunks().dictionary_encode("encode").indices
            for key in keys
        ]
        group_ids = lengths_to_offsets(
            np.diff([code.to_numpy() for code in codes]).any(axis=0)
        )
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield table[:last_group_start], group_ids[:last_group_start]
        remainder = table[last_group_start:]
    if remainder:
        yield remainder, np.zeros(len(remainder), np.int64)


@dataclass(frozen=True)
class EncodedWords:
    """Texts dictionary-encoded by word, so that each distinct word is processed only once."""

    vocabulary: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(texts: pa.Array) -> EncodedWords:
        """Split non-null texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def folded(self, separators: str) -> EncodedWords:
        """Lowercase and trim the words, replacing matches of ``separators`` with spaces."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), separators, " "
        )
        encoded = pc.ascii_trim(normalized, " ").dictionary_encode()
        tokens = encoded.indices.to_numpy()[self.tokens]
        return EncodedWords(encoded.dictionary, tokens, self.offsets)._without_empty()

    def _without_empty(self) -> EncodedWords:
        empty_indices = np.flatnonzero(self.tokens == self.vocabulary.index("").as_py())
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return EncodedWords(
            self.vocabulary, np.delete(self.tokens, empty_indices), offsets
        )


class WordCharacters:
    """The concatenated code points of a vocabulary, with each word padded by a space on each side."""

    def __init__(self, vocabulary: pa.Array):
        self.lengths = pc.utf8_length(vocabulary).to_numpy() + 2
        self.offsets = lengths_to_offsets(self.lengths)
        joined = f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} "
        self._points = np.frombuffer(joined.encode("utf-32-le"), "<u4")[
            : self.offsets[-1]
        ]

    def grams(self, orders: Sequence[int], bits: int) -> Iterator[np.ndarray]:
        """Yield the n-gram hash at each position, for each n in ``orders`` in ascending order.

        Hashes are below ``2 ** bits``, and are 0 where the n-gram would cross a word boundary.
        """
        num_chars = len(self._points)
        max_order = max(orders)
        padded = np.pad(self._points, (0, max_order))
        chars_left = (
            np.repeat(self.offsets[1:], self.lengths) - np.arange(num_chars)
        ).astype(np.int32)
        hashes = np.ones(num_chars, np.uint32)
        for order in range(1, max_order + 1):
            hashes += padded[order - 1 : order - 1 + num_chars]
            hashes *= _HASH_MULTIPLIER
            if order in orders:
                yield (hashes >> np.uint32(32 - bits)) * (chars_left >= order)
