"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword. For each bit, a logistic classifier on character n-grams learns
to separate the languages with a 1 from those with a 0. Codewords have a large Hamming distance, so
a misclassified bit can be corrected. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010):
the distance to a codeword is the sum of the per-bit margin losses, each weighted by how reliable
that bit is for that language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from prosemill.llm.batches import (
    WordCharacters,
    EncodedWords,
    segment_sums,
    chunk_texts,
)
from prosemill.llm.expressions import text_or_empty
from prosemill.llm.frames import with_struct_fields
from prosemill.llm.training_sample import SampleLimits, sample_texts

UNDETERMINED = "und"
DEFAULT_SAMPLE_BOUND = SampleLimits(rows=4_000, text_bytes=2 << 20)

_NOT_LETTERS = r"(?:^\pM|[^\pL\pM])\PL*"
_NGRAM_ORDERS = (1, 2, 3, 4, 5)
_HASH_BITS = 18
# Pseudocount added to the word count when averaging margins, so short texts get lower confidence.
_NEUTRAL_WORDS = 2
_SNIPPET_WORDS = (1, 2, 4, 9)
_TRAINING_STEPS = 12
_LEARNING_RATE = 0.3


def build_codebook(num_languages: int) -> np.ndarray:
    """Return one codeword of +1 and -1 per language. Any two differ in at least half their bits.

    Up to six languages use an exhaustive code, with one bit per possible split. Larger sets use the
    rows of a Hadamard matrix.
    """
    row_indices = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = np.arange(1, 1 << max(num_languages - 1, 0)) >> row_indices
    else:
        bits = np.bitwise_count(
            row_indices & np.arange(1, 1 << (num_languages - 1).bit_length())
        )
    return 1.0 - 2.0 * (bits & 1)


class _NgramFeatures:
    """Sparse matrix of texts by hashed n-grams, factored as text-by-word and word-by-n-gram."""

    def __init__(self, words: EncodedWords):
        self._words = words
        self._spellings = WordCharacters(words.vocabulary)
        self._grams = list(self._spellings.grams(_NGRAM_ORDERS, _HASH_BITS))
        self.word_counts = np.diff(words.offsets)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return one classifier's margin for each text."""
        per_character = sum(weights.take(ngram_ids) for ngram_ids in self._grams)
        per_word = segment_sums(per_character, self._spellings.offsets).astype(
            np.float64
        )
        totals = segment_sums(per_word.take(self._words.tokens), self._words.offsets)
        return totals / (self.word_counts + _NEUTRAL_WORDS)

    def gradient(self, margin_gradient: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient from the margins to the weights."""
        per_token = np.repeat(
            margin_gradient / (self.word_counts + _NEUTRAL_WORDS), self.word_counts
        )
        per_word = np.bincount(
            self._words.tokens, per_token, len(self._words.vocabulary)
        )
        per_character = np.repeat(per_word, self._spellings.lengths)
        gradient = sum(
            np.bincount(ngram_ids, per_character, 1 << _HASH_BITS)
            for ngram_ids in self._grams
        )
        gradient[0] = 0
        return gradient


def _fit_bit_classifier(
    features: _NgramFeatures, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression with AdaGrad. The initial accumulator regularizes rare n-grams."""
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    squared_gradient_sum = np.full(1 << _HASH_BITS, 0.1)
    for _ in range(_TRAINING_STEPS):
        errors = 0.5 - 0.5 * np.tanh(targets * features.margins(weights) / 2)
        gradient = features.gradient(targets * errors * sample_weights)
        squared_gradient_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def _split_snippets(words: EncodedWords) -> tuple[EncodedWords, np.ndarray]:
    """Split texts into snippets of a few words, and return them with their source text indices.

    Training uses snippets because short inputs are the ones most often misclassified.
    """
    split_points = np.cumsum(np.resize(_SNIPPET_WORDS, len(words.tokens)))
    offsets = np.union1d(split_points[split_points < len(words.tokens)], words.offsets)
    text_indices = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
    return EncodedWords(words.vocabulary, words.tokens, offsets), text_indices


@dataclass(frozen=True)
class LanguageModel:
    """Classifier over ``languages``, with per-bit ``weights`` and per-language ``reliability``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    reliability: np.ndarray

    @staticmethod
    def fit(texts: pa.Array, labels: Sequence[str]) -> LanguageModel:
        """Train on in-memory texts, using balanced class weights so all languages count equally."""
        snippets, text_indices = _split_snippets(
            EncodedWords.split(texts).folded(_NOT_LETTERS)
        )
        languages, label_ids, class_counts = np.unique(
            np.array(labels, object)[text_indices],
            return_inverse=True,
            return_counts=True,
        )
        features = _NgramFeatures(snippets)
        codebook = build_codebook(len(languages))
        weights = np.zeros((codebook.shape[1], 1 << _HASH_BITS), np.float32)
        accuracy = np.zeros(codebook.shape)
        for bit, targets in enumerate(codebook[label_ids].T):
            weights[bit] = _fit_bit_classifier(
                features, targets, class_counts.mean() / class_counts[label_ids]
            )
            is_correct = targets * features.margins(weights[bit]) > 0
            accuracy[:, bit] = (np.bincount(label_ids, is_correct) + 1) / (
                class_counts + 2
            )
        return LanguageModel(
            tuple(languages), weights, accuracy / accuracy.sum(1, keepdims=True)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of bit margins to language scores via a softmax over negative distances."""
        codebook = build_codebook(len(self.languages))
        distances = sum(
            np.logaddexp(0, -sign * margins) @ (self.reliability * (codebook == sign)).T
            for sign in (1, -1)
        )
        # Codewords differ in half their bits, so doubling puts a distance on the scale of a margin.
        unnormalized = np.exp(2 * (distances.min(axis=1, keepdims=True) - distances))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``ambiguous`` for non-null, in-memory texts."""
        features = _NgramFeatures(EncodedWords.split(texts).folded(_NOT_LETTERS))
        # Column 0 represents UNDETERMINED, which argmax selects only when all scores are zero.
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            margins = np.reshape(
                [features.margins(w) for w in self.weights], (-1, len(texts))
            )
            scores[:, 1:-1] = (
                self.decode(margins.T) * (features.word_counts > 0)[:, None]
            )
        second_score, top_score = np.sort(scores)[:, -2:].round(6).T
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        columns = [
            predictions,
            pa.array(top_score),
            pa.array(top_score - second_score < min_score_gap),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    sample_limits: SampleLimits = DEFAULT_SAMPLE_BOUND,
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows whose ``label_col`` is not null.

    Increase ``sample_limits`` with the number of languages; half a megabyte per language is ample.
    A language is learned only if its sampled texts contain at least one letter.
    """
    return LanguageModel.fit(
        *sample_texts(docs, col(label_col).cast("string"), sample_limits)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``, as with
    mixed-language text or an unknown script. Only the text column is read, without truncation, and
    no shuffle is needed.

    Null texts and texts without letters are labeled ``und``, score 0 and are ambiguous. The same
    applies to every text if the model had no training data. Ties go to the first language in code
    point order. Rows are scored independently, so duplicate rows get identical results, and empty
    input yields empty output. Existing columns are preserved unless an output column has the same
    name.
    """

    def predict(texts):
        return pa.concat_arrays(
            [model.predict(chunk, min_score_gap) for chunk in chunk_texts(texts)]
        )

    predict_udf = arrow_udf(
        predict, "lang_pred string, score double, ambiguous boolean"
    )
    return with_struct_fields(docs, predict_udf(text_or_empty()))
