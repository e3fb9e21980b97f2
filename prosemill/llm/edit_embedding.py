"""Randomized embedding of edit distance into Hamming distance, and fingerprints sampled from it.

Implements the method of Chakraborty, Goldenberg and Koucký (2016). At each step, a random walk
emits the current character and a random bit decides whether it advances. The bits depend on the
step and the character, and are shared by all texts. Two walks misaligned by an edit therefore drift
randomly until they realign, after which their output is identical. With k edits, the embeddings
usually differ in O(k²) positions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from prosemill.llm.batches import chunk_by_size, lengths_to_offsets

# The random bits repeat every PERIOD steps and distinguish CLASSES character classes.
PERIOD = 1024
CLASSES = 256

_BLOCK = 64
_RECORDS = 96
_NGRAM_SIZE = 4
_PIECE_SIZES = (8, 5, 3)
_COMPARISONS_PER_BATCH = 1 << 20
_CHARACTERS_PER_BATCH = 1 << 20
# Up to this edit limit, exploring all diagonals is cheaper than searching for unmatched pieces.
_SMALL_EDIT_LIMIT = 512
_PRUNE_INTERVAL_EDITS = 16


def to_code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function. Unlike a library RNG, it is stable across versions."""
    mixed = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


@dataclass(frozen=True)
class EditEmbedding:
    """``walks`` independent embeddings, each sampled in ``bands`` bands of ``band_size`` positions.

    A fingerprint has one byte per sample. Fingerprints are comparable only if their settings match.
    """

    walks: int = 4
    bands: int = 4
    band_size: int = 8
    seed: int = 0

    @property
    def size(self) -> int:
        """The fingerprint size in bytes."""
        return self.walks * self.bands * self.band_size

    def _random(self, stream: int, *shape: int) -> np.ndarray:
        start = splitmix64(np.array([2 * self.seed + stream]))
        return splitmix64(start + np.arange(np.prod(shape), dtype=np.uint64)).reshape(
            shape
        )

    def coins(self) -> np.ndarray:
        """Return the random bits that decide whether to advance, by walk, step and character class."""
        should_advance = (
            self._random(0, self.walks, PERIOD, CLASSES) >> np.uint64(63) == 1
        )
        should_advance[:, -1] = True
        return should_advance

    def places(self, walk: int, lengths: np.ndarray) -> np.ndarray:
        """Return one row of sample positions for each embedding length.

        Each position is uniform over the whole embedding, regardless of length. It is the last one
        selected by a shared reservoir sample, so embeddings of similar length usually agree on it.
        """
        draws = self._random(1, self.walks, self.bands * self.band_size, _RECORDS)[walk]
        selections = np.zeros(draws.shape)
        for i in range(1, _RECORDS):
            uniform = (draws[:, i] + 1.0) / 2.0**64
            selections[:, i] = np.floor((selections[:, i - 1] + 1) / uniform)
        positions = [
            row[np.searchsorted(row, np.maximum(lengths, 1)) - 1] for row in selections
        ]
        return np.stack(positions, axis=1).astype(np.int64)

    def fingerprints(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of bytes per text; each byte hashes a sampled position and its character."""
        steps = np.arange(PERIOD)[:, None]
        advance_steps = np.where(self.coins(), steps, PERIOD)
        next_step = np.minimum.accumulate(advance_steps[:, ::-1], axis=1)[:, ::-1] + 1
        repeats = np.minimum(next_step - steps, 255).astype(np.uint8)
        next_state = next_step % PERIOD + PERIOD * np.arange(self.walks)[:, None, None]
        # Order by character class so the entries for a language's frequent letters stay in CPU cache.
        repeats, next_state = (
            table.transpose(2, 0, 1).copy() for table in (repeats, next_state)
        )

        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        longest_first = np.argsort(-lengths)
        result = np.zeros((len(texts), self.size), np.uint8)
        for chunk in chunk_by_size(lengths[longest_first] + _BLOCK):
            indices = longest_first[chunk]
            result[indices] = self._sample(
                [texts[i] for i in indices], repeats, next_state
            )
        return result * (lengths > 0)[:, None]

    def _sample(
        self, texts: list[str], repeats: np.ndarray, next_state: np.ndarray
    ) -> np.ndarray:
        lengths = np.array([len(text) for text in texts])
        block_counts = lengths // _BLOCK + 1
        code_points = to_code_points(
            "".join(map(str.ljust, texts, block_counts * _BLOCK))
        )
        starts = lengths_to_offsets(block_counts)[:-1] * _BLOCK
        offsets = np.zeros(len(code_points) + 1, np.int64)
        samples = []
        for walk, emit_counts in enumerate(
            self._walk(code_points, block_counts, repeats, next_state)
        ):
            offsets[1:] = emit_counts.ravel()
            np.cumsum(offsets, out=offsets)
            positions = self.places(walk, offsets[starts + lengths] - offsets[starts])
            chars = code_points[
                np.searchsorted(offsets, offsets[starts, None] + positions, "right") - 1
            ]
            samples.append(splitmix64(positions << 21 | chars) >> np.uint64(56))
        return np.hstack(samples)

    def _walk(
        self,
        code_points: np.ndarray,
        block_counts: np.ndarray,
        repeats: np.ndarray,
        next_state: np.ndarray,
    ) -> np.ndarray:
        """Count how often each walk emits each character, vectorized over texts sorted longest first."""
        classes = (code_points ^ code_points >> 8).astype(np.uint8).reshape(-1, _BLOCK)
        block_offsets = lengths_to_offsets(block_counts)
        emit_counts = np.empty((self.walks, len(classes), _BLOCK), np.uint8)
        state = np.repeat(
            np.arange(self.walks)[:, None] * PERIOD, len(block_counts), axis=1
        )
        for block, num_active in enumerate(
            np.searchsorted(-block_counts, -np.arange(block_counts[0]))
        ):
            active_blocks = block_offsets[:num_active] + block
            state = state[:, :num_active]
            class_starts = classes[active_blocks].T.astype(np.intp, "C") * (
                self.walks * PERIOD
            )
            table_indices = np.repeat(class_starts[:, None], self.walks, axis=1)
            for indices in table_indices:
                indices += state
                state = next_state.take(indices)
            emit_counts[:, active_blocks] = repeats.take(table_indices).transpose(
                1, 2, 0
            )
        return emit_counts


def _count_ngrams(text: str, bits: int) -> np.ndarray:
    """Count the text's n-grams in ``2 ** bits`` hash buckets."""
    code_points = to_code_points(text)
    hashes = np.zeros(max(len(text) - _NGRAM_SIZE + 1, 0), np.uint32)
    for shift in range(_NGRAM_SIZE):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return np.bincount(hashes >> 32 - bits, minlength=1 << bits).astype(np.int32)


def _find_unmatched_pieces(
    left: np.ndarray, right: np.ndarray, size: int, limit: int
) -> list[int]:
    """Split ``left`` into pieces and return the offsets of those with no nearby match in ``right``.

    Any alignment with at most ``limit`` edits has at least one edit in each unmatched piece.
    """
    if min(len(left), len(right)) < size:
        return []

    def hash_with_positions(code_points: np.ndarray, step: int) -> np.ndarray:
        positions = np.arange(0, len(code_points) - size + 1, step)
        hashes = np.zeros(len(positions), np.int64)
        for shift in range(size):
            hashes *= 1009
            hashes += code_points[shift::step][: len(positions)]
        return hashes << 34 | positions + (1 << 32)

    # A piece's shift is bounded, as the remaining edits must still cover the length difference.
    length_diff = len(right) - len(left)
    pieces = np.sort(hash_with_positions(left, size))
    candidates = np.sort(hash_with_positions(right, 1))
    starts = np.searchsorted(candidates, pieces - (limit - length_diff) // 2)
    ends = np.searchsorted(candidates, pieces + (limit + length_diff) // 2, "right")
    return np.sort(pieces[starts == ends] & 0xFFFFFFFF).tolist()


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or ``None`` if it exceeds ``limit``."""
    return edit_distances([(left, right, limit)])[0]


def edit_distances(pairs: Sequence[tuple[str, str, int]]) -> list[int | None]:
    """Compute the :func:`edit_distance` for each ``(left, right, limit)`` tuple.

    Pairs with similar limits are batched, which is much faster than processing them one at a time.
    """
    candidate_ids = [
        i for i, (a, b, limit) in enumerate(pairs) if abs(len(a) - len(b)) <= limit
    ]
    candidate_ids.sort(key=lambda i: pairs[i][2])
    sizes = np.array(
        [len(pairs[i][0]) + len(pairs[i][1]) for i in candidate_ids], np.int64
    )
    distances = {}
    for chunk in chunk_by_size(sizes, _CHARACTERS_PER_BATCH):
        candidates, unmatched_pieces = _prefilter_pairs(
            {i: pairs[i] for i in candidate_ids[chunk]}
        )
        if candidates:
            distances |= _ukkonen_distances(candidates, unmatched_pieces)
    return [distances.get(i) for i in range(len(pairs))]


_Pairs = dict[int, tuple[str, str, int]]
_UnmatchedPieces = dict[int, list[list[int]]]


def _prefilter_pairs(pairs: _Pairs) -> tuple[_Pairs, _UnmatchedPieces]:
    """Drop pairs whose lower bound on edit distance exceeds their limit.

    Return the remaining pairs and, for those with large limits, the results of
    :func:`_find_unmatched_pieces`.
    """
    candidates = {}
    unmatched_pieces = {}
    ngram_counts = cache(_count_ngrams)
    for i, (left, right, limit) in pairs.items():
        shorter, longer = sorted((left, right), key=len)
        bits = len(longer).bit_length() + 1
        # Count filter: an edit changes only the n-grams that overlap it.
        if (
            np.maximum(
                ngram_counts(longer, bits) - ngram_counts(shorter, bits), 0
            ).sum()
            > _NGRAM_SIZE * limit
        ):
            continue
        if limit > _SMALL_EDIT_LIMIT:
            code_points = to_code_points(left), to_code_points(right)
            pieces = [
                _find_unmatched_pieces(*code_points, size, limit)
                for size in _PIECE_SIZES
            ]
            if max(map(len, pieces)) > limit:
                continue
            unmatched_pieces[i] = pieces
        candidates[i] = left, right, limit
    return candidates, unmatched_pieces


class _PackedTextPairs:
    """Two concatenated sets of texts, with a 64-bit word of packed characters at each position."""

    def __init__(self, left_texts: Sequence[str], right_texts: Sequence[str]):
        (left, self.left_starts), (right, self.right_starts) = map(
            self._lay_out, (left_texts, right_texts)
        )
        used = np.zeros(max(left.max(), right.max()) + 1, bool)
        used[left] = used[right] = True
        alphabet = np.flatnonzero(used)
        codes = np.zeros(
            len(used), np.min_scalar_type(len(alphabet) + 1).newbyteorder("<")
        )
        codes[alphabet] = np.arange(len(alphabet)) + 2
        self._bits = 8 * codes.itemsize
        self._per_word = 8 // codes.itemsize
        # Sentinels 0 (left) and 1 (right) terminate each text, so no match extends past its end.
        self._left = self._words(
            codes[left], self.left_starts + list(map(len, left_texts)), 0
        )
        self._right = self._words(
            codes[right], self.right_starts + list(map(len, right_texts)), 1
        )

    @staticmethod
    def _lay_out(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        distinct = list(dict.fromkeys(texts))
        starts = dict(
            zip(distinct, lengths_to_offsets([len(text) + 1 for text in distinct]))
        )
        return to_code_points(" ".join([*distinct, ""])), np.array(
            [starts[text] for text in texts]
        )

    def _words(self, codes: np.ndarray, ends: np.ndarray, sentinel: int) -> np.ndarray:
        padded = np.concatenate((codes, np.zeros(self._per_word, codes.dtype)))
        padded[ends] = sentinel
        return np.ndarray(len(codes), "<u8", padded, strides=padded.strides).copy()

    def _differences(
        self, left_positions: np.ndarray, right_positions: np.ndarray
    ) -> np.ndarray:
        return self._left.take(left_positions, mode="clip") ^ self._right.take(
            right_positions, mode="clip"
        )

    def _equal_characters(self, differences: np.ndarray) -> np.ndarray:
        return np.bitwise_count(~differences & differences - 1) // self._bits

    def slide(self, positions: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """Advance each left position to its first mismatch with the shifted right position."""
        differences = self._differences(positions, positions + shifts)
        positions = positions + self._equal_characters(differences)
        (active,), num_words = (differences == 0).nonzero(), 8
        while len(active):
            num_words = min(8 * num_words, _COMPARISONS_PER_BATCH // len(active) + 1)
            word_starts = positions[active, None] + np.arange(
                0, num_words * self._per_word, self._per_word
            )
            differences = self._differences(
                word_starts, word_starts + shifts[active, None]
            )
            stop_mask = differences != 0
            stop_mask[:, -1] = True
            first_stop = np.arange(len(active)), stop_mask.argmax(axis=1)
            differences = differences[first_stop]
            positions[active] = word_starts[first_stop] + self._equal_characters(
                differences
            )
            active = active[differences == 0]
        return positions


def _ukkonen_distances(
    pairs: _Pairs, unmatched_pieces: _UnmatchedPieces
) -> dict[int, int]:
    """Return the edit distances of the pairs that are within their limits.

    For each edit count, this finds the furthest-reaching point on every diagonal (Ukkonen, 1985).
    The cost grows with the distance rather than the product of the lengths. A pair is pruned once
    its remaining text is known to need more edits than its limit allows.
    """
    left_texts, right_texts, limits = zip(*pairs.values(), strict=True)
    packed = _PackedTextPairs(left_texts, right_texts)
    starts = packed.left_starts
    lengths = np.array(list(map(len, left_texts)))
    target_diags = list(map(len, right_texts)) - lengths
    active_pairs = np.array(
        [[*pairs], limits, target_diags, starts, starts + lengths, packed.right_starts]
    )
    frontier = starts[:, None].copy()
    min_diag = 0
    edits = 0
    distances = {}
    while active_pairs.size:
        pair_ids, limits, target_diags, starts, ends, right_starts = active_pairs
        # A diagonal cannot reach the target if it is further away than the remaining edit budget.
        low = int((target_diags - limits).min())
        high = int((target_diags + limits).max())
        rows = np.arange(len(pair_ids))
        shifts = (right_starts - starts)[:, None]
        done = np.zeros(len(pair_ids), bool)
        while not done.any():
            width = frontier.shape[1]
            diagonals = shifts + np.arange(min_diag, min_diag + width)
            padded = np.full((len(rows), width + 4), -2)
            padded[:, 2:-2] = packed.slide(frontier.ravel(), diagonals.ravel()).reshape(
                -1, width
            )
            reached_end = (
                padded[
                    rows,
                    np.minimum(np.maximum(target_diags - min_diag + 2, 0), width + 2),
                ]
                >= ends
            )
            done = reached_end | (limits == edits)
            if unmatched_pieces and not edits % _PRUNE_INTERVAL_EDITS:
                for row, furthest in enumerate(
                    (frontier.max(axis=1) - starts).tolist()
                ):
                    for piece_starts in unmatched_pieces.get(pair_ids[row], ()):
                        done[row] |= (
                            edits
                            + len(piece_starts)
                            - bisect_left(piece_starts, furthest)
                            > limits[row]
                        )
            edits += 1
            first = max(min_diag - 1, low + edits)
            last = min(min_diag + width, high - edits)
            padded = padded[:, first - min_diag + 1 : last - min_diag + 4]
            min_diag = first
            frontier = np.maximum(
                np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
            )
        distances |= dict.fromkeys(pair_ids[reached_end].tolist(), edits - 1)
        active_pairs = active_pairs[:, ~done]
        frontier = frontier[~done]
    return distances
