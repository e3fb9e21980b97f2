"""Count-based word and character n-gram features for binary classification.

A label applies to a whole document, in which only a few words are informative. Gradient descent
needs many documents to find them, while counting needs few, so the counts are used as input
features for the network.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from prosemill.llm.batches import WordCharacters, EncodedWords

_NGRAM_SIZES = (3, 4, 5, 6, 7, 8, 9)
# A key gets a weight once it is much more likely to be this many times as frequent in class 1 than
# equally frequent in both. The weight ramps from zero to full between the two log odds below.
_MIN_RATE_RATIO = 20
_DOUBTFUL, _CERTAIN = 2.0, 12.0
_FILTER_BITS = 20


class Vocabulary:
    """Distinct words with a 32-bit hash key for each word and each character n-gram."""

    def __init__(self, words: pa.Array):
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.word_keys = np.fromiter(
            map(xxh32_intdigest, word_bytes), np.uint32, len(words)
        )
        self.spellings = WordCharacters(words)
        self.owners = np.repeat(
            np.arange(len(words), dtype=np.int32), self.spellings.lengths
        )

    def keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (keys, word indices) for whole words, then each n-gram size. Key 0 means no key."""
        yield self.word_keys, np.arange(len(self.word_keys))
        for ngram_keys in self.spellings.grams(_NGRAM_SIZES, 32):
            yield ngram_keys, self.owners


def count_distinct_contexts(
    words: EncodedWords, labels: np.ndarray, folds: np.ndarray, num_folds: int
) -> np.ndarray:
    """Count the distinct contexts of each word, by fold and class.

    A context is the previous and next word, so duplicated passages and lines count only once.
    """
    lengths = np.diff(words.offsets)
    vocab_size = len(words.vocabulary)
    tokens = words.tokens.astype(np.int64)
    classes = np.repeat(labels, lengths)
    contexts = (
        (np.roll(tokens, 1) * vocab_size + tokens) * vocab_size + np.roll(tokens, -1)
    ) * 2 + classes
    _, first_idx = np.unique(contexts, return_index=True)
    bins = (
        np.repeat(folds, lengths)[first_idx] * 2 + classes[first_idx]
    ) * vocab_size + tokens[first_idx]
    return np.bincount(bins, minlength=num_folds * 2 * vocab_size).reshape(
        num_folds, 2, vocab_size
    )


def _discounted_log_ratio(
    neg_counts: np.ndarray, pos_counts: np.ndarray, pos_fraction: float
) -> np.ndarray:
    """Return the log ratio of each key's rates in the two classes, scaled by confidence."""
    scale = 1 + pos_fraction * (_MIN_RATE_RATIO - 1)
    log_odds = pos_counts * np.log(_MIN_RATE_RATIO) - (
        pos_counts + neg_counts
    ) * np.log(scale)
    confidence = np.clip((log_odds - _DOUBTFUL) / (_CERTAIN - _DOUBTFUL), 0, 1)
    return confidence * np.log(
        (pos_counts / pos_fraction + 1) / (neg_counts / (1 - pos_fraction) + 1)
    )


@dataclass(frozen=True)
class EvidenceWeights:
    """Lookup tables, one per key type, of the sorted keys that predict class 1 and their weights."""

    tables: list[tuple[np.ndarray, np.ndarray]]

    @staticmethod
    def estimate(vocabulary: Vocabulary, counts: np.ndarray) -> list[EvidenceWeights]:
        """Estimate one set of weights for each pair of class 0 and class 1 word counts."""
        estimates = [EvidenceWeights([]) for _ in counts]
        for keys, word_ids in vocabulary.keys():
            unique_keys, key_ids = np.unique(keys[keys > 0], return_inverse=True)
            valid_word_ids = word_ids[keys > 0]
            for estimate, pair in zip(estimates, counts, strict=True):
                neg_counts, pos_counts = (
                    np.bincount(key_ids, count[valid_word_ids]) for count in pair
                )
                weights = _discounted_log_ratio(
                    neg_counts, pos_counts, (pair[1].sum() + 1) / (pair.sum() + 2)
                )
                estimate.tables.append((unique_keys[weights > 0], weights[weights > 0]))
        return estimates

    def of(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return two features per word: its own weight and the maximum weight of its n-grams."""
        features = np.zeros((2, len(vocabulary.word_keys)), np.float32)
        for table_index, (keys, word_ids) in enumerate(vocabulary.keys()):
            table_keys, weights = self.tables[table_index]
            prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
            prefix_filter[table_keys >> 32 - _FILTER_BITS] = True
            candidates = np.flatnonzero(prefix_filter.take(keys >> 32 - _FILTER_BITS))
            positions = np.searchsorted(table_keys, keys[candidates]) % max(
                len(table_keys), 1
            )
            matched_weights = weights[positions] * (
                table_keys[positions] == keys[candidates]
            )
            np.maximum.at(
                features[min(table_index, 1)],
                word_ids[candidates],
                matched_weights.astype(np.float32),
            )
        return features.T
