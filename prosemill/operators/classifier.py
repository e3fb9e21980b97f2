"""A language classifier trained on labels from the hosted model's past responses.

The model is a logistic regression on the term frequencies of the corpus's most common words.
Those are the function words of its languages, so it can distinguish mixed-language from
monolingual text without a predefined word list.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    explode,
    from_json,
    greatest,
    lit,
    md5,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from prosemill.functions.language import EXCERPT_CHARS, excerpt_words
from prosemill.operators.ordering import with_position
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import read_text, write_text

VOCABULARY_SIZE = 256
DECISION_THRESHOLD = 0.5

# Strong regularization suits the noisy labels and makes the fit converge in a few iterations.
_REGULARIZATION = 0.2
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class RelevanceModel:
    """A linear model with one weight per word. With no vocabulary, it predicts ``base_rate``."""

    base_rate: float
    vocabulary: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    intercept: float = 0.0
    excerpt_chars: int | None = EXCERPT_CHARS

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``ocr_text`` is relevant."""
        if not self.vocabulary:
            return documents.withColumn("score", lit(self.base_rate))
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        terms = zip_with("features", weights, lambda feature, weight: feature * weight)
        margin = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        features_df = _with_features(documents, self.vocabulary, self.excerpt_chars)
        return features_df.select(
            *documents.columns, (1 / (1 + exp(-margin))).alias("score")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single human-readable JSON file."""
        write_text(spark, path, json.dumps(asdict(self), ensure_ascii=False, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RelevanceModel:
        """Load a saved model."""
        params = json.loads(read_text(spark, path))
        params.update(
            vocabulary=tuple(params["vocabulary"]), weights=tuple(params["weights"])
        )
        return cls(**params)


def _with_features(
    documents: DataFrame, vocabulary: tuple[str, ...], excerpt_chars: int | None
) -> DataFrame:
    """Add ``features``: the square root of each vocabulary word's relative term frequency."""
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "_words", "_counts"
    )
    tokenized = documents.withColumn(
        "_words", excerpt_words(col("ocr_text"), excerpt_chars)
    )
    num_words = greatest(F.size("_words"), lit(1))
    features = transform(
        vector_to_array(col("_counts")), lambda count: sqrt(count / num_words)
    )
    return vectorizer.transform(tokenized).select(
        *documents.columns, features.alias("features")
    )


def train_test_split(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets by text hash, so duplicates cannot leak between them."""
    examples = manifest.filter(
        col("is_relevant").isNotNull() & col("ocr_text").isNotNull()
    )
    is_test = md5("ocr_text") < "4"
    return examples.filter(~is_test), examples.filter(is_test)


def _build_vocabulary(
    documents: DataFrame, size: int, excerpt_chars: int | None
) -> tuple[str, ...]:
    """Return the ``size`` words with the highest document frequency."""
    distinct_words = array_distinct(excerpt_words(col("ocr_text"), excerpt_chars))
    doc_freqs = (
        documents.select(explode(distinct_words).alias("word")).groupBy("word").count()
    )
    return tuple(
        row.word for row in doc_freqs.orderBy(desc("count"), "word").take(size)
    )


def train(
    examples: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
    excerpt_chars: int | None = EXCERPT_CHARS,
) -> RelevanceModel:
    """Fit ``is_relevant`` on ``ocr_text``. Fall back to the base rate if a class is missing."""
    vocabulary = _build_vocabulary(examples, vocabulary_size, excerpt_chars)
    train_df = examples.select(
        col("is_relevant").cast("double").alias("label"), "ocr_text"
    )
    if vocabulary:
        features_df = _with_features(train_df, vocabulary, excerpt_chars)
        vector = array_to_vector(col("features")).alias("features")
        train_df = checkpoint(features_df.select("label", vector))

    base_rate = train_df.agg(coalesce(avg("label"), lit(0.5))).first()[0]
    if not vocabulary or base_rate in (0.0, 1.0):
        return RelevanceModel(base_rate)
    lr_model = LogisticRegression(regParam=_REGULARIZATION, tol=_TOLERANCE).fit(
        train_df
    )
    weights = tuple(lr_model.coefficients.toArray().tolist())
    return RelevanceModel(
        base_rate, vocabulary, weights, lr_model.intercept, excerpt_chars
    )


def is_accepted(score: Column) -> Column:
    """Return whether a score meets the decision threshold."""
    return score >= DECISION_THRESHOLD


def compute_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute accuracy, precision and recall of ``predicted`` against ``label``."""
    label = col("label")
    predicted = col("predicted")
    true_positives = count_if(label & predicted)
    metrics = predictions.agg(
        F.count("*").alias("examples"),
        try_divide(count_if(label == predicted), F.count("*")).alias("accuracy"),
        try_divide(true_positives, count_if(predicted)).alias("precision"),
        try_divide(true_positives, count_if(label)).alias("recall"),
    )
    return metrics.first().asDict()


def route_by_confidence(scored: DataFrame, review_one_in: int = 10) -> DataFrame:
    """Add ``route``: ``ask`` for the least confident scores, else ``accept`` or ``reject``."""
    scored = checkpoint(scored)
    review_count = math.ceil(scored.count() / review_one_in)
    confidence = F.abs(col("score") - DECISION_THRESHOLD)
    route = (
        when(col("position") < review_count, "ask")
        .when(is_accepted(col("score")), "accept")
        .otherwise("reject")
    )
    ranked = with_position(scored, order=[confidence, "pdf_path"])
    return ranked.select(*scored.columns, route.alias("route"))
