"""Toxicity scoring using a bidirectional GRU with attention pooling.

The network (:mod:`.recurrent`) processes overlapping windows of words. Each word's features are a
learned word embedding, the mean of its learned character trigram embeddings, and the
:mod:`.word_evidence` for the word and its character n-grams. A text's score is the maximum over its
windows.

Labels are per document, so training uses multiple-instance learning: each round selects every
text's highest-scoring window under the current weights and trains on those windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from prosemill.llm import recurrent
from prosemill.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    chunk_texts,
)
from prosemill.llm.expressions import text_or_empty
from prosemill.llm.frames import with_struct_fields
from prosemill.llm.training_sample import (
    SampleLimits,
    sample_balanced,
    count_by_label,
    sample_texts,
)
from prosemill.llm.word_evidence import (
    EvidenceWeights,
    Vocabulary,
    count_distinct_contexts,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=6_000, text_bytes=12 << 20)
WINDOW_WORDS = 64
STRIDE_WORDS = 48

_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_WORD_BITS, _TRIGRAM_BITS = 16, 14
_EMBEDDING, _HIDDEN = 4, 12
_EVIDENCE_SCALE = 0.5
_WINDOW_BATCH_SIZE = 512
_NUM_FOLDS = 5
_ROUNDS = 3
_STEPS_PER_ROUND = 70
_WINDOWS_PER_CLASS = 32
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.1


@dataclass(frozen=True)
class _SlidingWindows:
    """Overlapping windows that cover every word of every text; a text without words has none."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def over(offsets: np.ndarray) -> _SlidingWindows:
        text_lengths = np.diff(offsets)
        max_starts = np.maximum(text_lengths - WINDOW_WORDS, 0)
        counts = -(-max_starts // STRIDE_WORDS) + (text_lengths > 0)
        text_indices = np.repeat(np.arange(len(text_lengths)), counts)
        starts = offsets[text_indices] + np.minimum(
            concat_ranges(0, counts) * STRIDE_WORDS, max_starts[text_indices]
        )
        return _SlidingWindows(
            text_indices, starts, np.minimum(text_lengths, WINDOW_WORDS)[text_indices]
        )

    def places(
        self, window_indices: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' token positions per step, and a mask that is false for padding."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        mask = steps < self.lengths[window_indices]
        return self.starts[window_indices] + steps * mask, mask

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        counts = np.bincount(self.texts)
        return np.lexsort((-scores, self.texts))[
            lengths_to_offsets(counts[counts > 0])[:-1]
        ]


class _WindowFeaturizer:
    """Builds input features for the windows of a batch of texts and runs the network on them."""

    def __init__(
        self, words: EncodedWords, vocabulary: Vocabulary, token_evidence: np.ndarray
    ):
        self.windows = _SlidingWindows.over(words.offsets)
        self._tokens = words.tokens
        self._evidence = token_evidence * _EVIDENCE_SCALE
        self._word_rows = vocabulary.word_keys >> 32 - _WORD_BITS
        self._spellings = vocabulary.spellings
        (self._trigrams,) = vocabulary.spellings.grams((3,), _TRIGRAM_BITS)

    def _trigrams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.maximum(self._spellings.lengths[words] - 2, 1)
        return (
            self._trigrams[concat_ranges(self._spellings.offsets[words], counts)],
            counts,
        )

    def _embed(self, weights: recurrent.Weights, words: np.ndarray) -> np.ndarray:
        trigrams, counts = self._trigrams_of(words)
        offsets = lengths_to_offsets(counts)
        means = [
            segment_sums(row[trigrams], offsets) / counts
            for row in weights["trigrams"].T
        ]
        return np.column_stack(
            (weights["words"][self._word_rows[words]], *means)
        ).astype("f4")

    def _inputs(
        self, embeddings: np.ndarray, positions: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        evidence = self._evidence.take(positions, axis=0)
        return np.concatenate((embeddings, evidence), axis=2) * mask[..., None]

    def evidence_totals(self) -> np.ndarray:
        """Return each window's summed evidence, as an initial estimate of its toxicity."""
        prefix_sums = np.concatenate(
            ([0], np.cumsum(self._evidence.sum(axis=1), dtype=np.float64))
        )
        return (
            prefix_sums[self.windows.starts + self.windows.lengths]
            - prefix_sums[self.windows.starts]
        )

    def logits(self, weights: recurrent.Weights) -> np.ndarray:
        """Return the network's logit for every window."""
        embeddings = self._embed(weights, np.arange(len(self._word_rows)))
        logits = np.empty(len(self.windows.texts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            positions, mask = self.windows.places(batch)
            inputs = self._inputs(
                embeddings.take(self._tokens[positions], axis=0), positions, mask
            )
            logits[batch], _ = recurrent.forward(weights, inputs, mask)
        return logits

    def learn(
        self, weights: recurrent.Weights, window_indices: np.ndarray, labels: np.ndarray
    ):
        """Apply an SGD step to the embeddings for a minibatch, and return the network's gradients.

        Plain SGD keeps updates to rare words' embeddings small, whereas Adam would overfit them.
        """
        positions, mask = self.windows.places(window_indices)
        words, inverse = np.unique(self._tokens[positions], return_inverse=True)
        inputs = self._inputs(self._embed(weights, words)[inverse], positions, mask)
        logits, backward = recurrent.forward(weights, inputs, mask, training=True)
        errors = (recurrent.sigmoid(logits) - labels).astype(np.float32)
        gradients, d_inputs = backward(errors / len(window_indices))

        updates = np.zeros((len(words), 2 * _EMBEDDING), np.float32)
        np.add.at(
            updates,
            inverse[mask],
            _EMBEDDING_RATE * d_inputs[mask][:, : 2 * _EMBEDDING],
        )
        trigrams, counts = self._trigrams_of(words)
        trigram_updates = np.repeat(
            updates[:, _EMBEDDING:] / counts[:, None], counts, axis=0
        )
        np.subtract.at(
            weights["words"], self._word_rows[words], updates[:, :_EMBEDDING]
        )
        np.subtract.at(
            weights["trigrams"], trigrams, trigram_updates.astype(np.float32)
        )
        return gradients


def _cross_fit_featurizer(
    words: EncodedWords, labels: np.ndarray
) -> tuple[_WindowFeaturizer, EvidenceWeights]:
    """Return a featurizer with out-of-fold evidence, and the evidence weights fitted on all texts.

    Each text's evidence comes only from other texts, as it will at inference time.
    """
    vocabulary = Vocabulary(words.vocabulary)
    folds = np.arange(len(labels)) % _NUM_FOLDS
    counts = count_distinct_contexts(words, labels, folds, _NUM_FOLDS)
    total_counts = counts.sum(axis=0, keepdims=True)
    full_evidence, *out_of_fold = EvidenceWeights.estimate(
        vocabulary, np.vstack((total_counts, total_counts - counts))
    )
    evidence_by_fold = np.stack([evidence.of(vocabulary) for evidence in out_of_fold])
    token_evidence = evidence_by_fold[
        np.repeat(folds, np.diff(words.offsets)), words.tokens
    ]
    return _WindowFeaturizer(words, vocabulary, token_evidence), full_evidence


def _train(
    featurizer: _WindowFeaturizer, labels: np.ndarray, weights: recurrent.Weights, rng
) -> None:
    optimiser = recurrent.Adam(weights)
    window_labels = labels[featurizer.windows.texts]
    learning_rates = np.linspace(
        _NETWORK_RATE, _NETWORK_RATE / 10, _ROUNDS * _STEPS_PER_ROUND
    )
    for round_index, round_rates in enumerate(np.split(learning_rates, _ROUNDS)):
        top_windows = featurizer.windows.worst(
            featurizer.logits(weights) if round_index else featurizer.evidence_totals()
        )
        windows_by_class = [
            top_windows[window_labels[top_windows] == label] for label in (0, 1)
        ]
        for learning_rate in round_rates:
            batch = np.concatenate(
                [
                    rng.choice(windows, _WINDOWS_PER_CLASS)
                    for windows in windows_by_class
                ]
            )
            optimiser.step(
                featurizer.learn(weights, batch, window_labels[batch]),
                float(learning_rate),
            )


@dataclass(frozen=True)
class ToxicityModel:
    """The network ``weights``, including embeddings, and the ``evidence`` used as features."""

    weights: recurrent.Weights
    evidence: EvidenceWeights

    @staticmethod
    def fit(
        texts: pa.Array, labels: Sequence[int], toxic_prior: float, seed: int = 0
    ) -> ToxicityModel:
        """Fit a model on in-memory texts. ``toxic_prior`` is the toxic fraction of the corpus."""
        labels = np.array(labels, np.int64)
        rng = np.random.default_rng(seed)
        featurizer, evidence = _cross_fit_featurizer(
            EncodedWords.split(texts).folded(_SEPARATOR_PATTERN), labels
        )
        weights = recurrent.init_weights(2 * _EMBEDDING + 2, _HIDDEN, rng) | {
            "words": np.zeros((1 << _WORD_BITS, _EMBEDDING), np.float32),
            "trigrams": np.zeros((1 << _TRIGRAM_BITS, _EMBEDDING), np.float32),
        }
        if len(set(labels[featurizer.windows.texts])) == 2:
            _train(featurizer, labels, weights, rng)
        else:
            weights["output"][:] = 0
        # Training batches are class-balanced, so correct the bias for the corpus prior.
        weights["bias"] += np.log(toxic_prior / (1 - toxic_prior))
        return ToxicityModel(weights, evidence)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each in-memory text. Texts must not be null."""
        words = EncodedWords.split(texts).folded(_SEPARATOR_PATTERN)
        vocabulary = Vocabulary(words.vocabulary)
        featurizer = _WindowFeaturizer(
            words, vocabulary, self.evidence.of(vocabulary)[words.tokens]
        )
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            featurizer.windows.texts,
            recurrent.sigmoid(featurizer.logits(self.weights)),
        )
        return scores.round(5)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a sample of labelled documents, bounded by ``sample_limits``.

    ``docs`` and ``labels`` are joined on ``doc_id``. Values of ``toxic`` other than 0 and 1,
    including null, are ignored, as are labels with no matching document. Without examples of both
    classes, the model scores every text that has words as the smoothed fraction of toxic labels,
    which is below 0.5 if no label is toxic.
    """
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    valid_labels_df = valid_labels_df.filter(col("label").isin(0, 1)).withColumn(
        "key", xxhash64("doc_id")
    )
    counts = {0: 0, 1: 0} | count_by_label(valid_labels_df)
    sampled_labels_df = broadcast(
        sample_balanced(valid_labels_df, counts, sample_limits.rows).drop("key")
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    toxic_prior = (counts[1] + 0.1) / (counts[0] + counts[1] + 1)
    return ToxicityModel.fit(
        *sample_texts(labelled_df, col("label"), sample_limits), toxic_prior, seed
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    Scoring reads only the text and needs no shuffle. Every window is scored, so toxic content at
    the end of a long text is not truncated or diluted. A null text, or one with no letter or digit,
    scores 0. Rows are scored independently, so duplicate rows produce duplicate results, and empty
    input produces empty output. Other columns are preserved, unless an added column has the same
    name.
    """

    def predict_batch(texts):
        scores = np.concatenate([model.score(chunk) for chunk in chunk_texts(texts)])
        columns = [scores, (scores >= threshold).astype(np.int32)]
        return pa.StructArray.from_arrays(columns, ["score", "predicted"])

    return with_struct_fields(
        docs, arrow_udf(predict_batch, "score double, predicted int")(text_or_empty())
    )
