"""Five-stage pipeline from a documents table to token IDs packed into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the five ``documents`` columns; other input columns are ignored. Every stage
handles null, empty and very long texts and duplicate rows, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SEQUENCE_TOKENS,
    build_mix_plan,
    get_pseudonym_key,
    read_corpus,
    repartition_if_small,
    tokenize_corpus,
)
from prosemill.llm.frames import store
from prosemill.llm.jaccard_join import deduplicate_by_cluster, cluster_by_jaccard
from prosemill.llm.language_id import identify_language, train_language_model
from prosemill.llm.mixing import apply_mix
from prosemill.llm.packing import pack
from prosemill.llm.pseudonyms import pseudonymize
from prosemill.schemas import column_names

COLUMNS = column_names(DOCUMENTS_SCHEMA)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and set ``lang`` to its prediction.

    Ambiguous texts are dropped, including null texts and those without letters. Duplicate rows are
    kept or dropped together. With no training labels, every text containing a letter is kept as is.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}")).select(COLUMNS)
    predictions = identify_language(repartition_if_small(docs), model)
    return (
        predictions.filter(~col("ambiguous"))
        .withColumn("lang", col("lang_pred"))
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest ID.

    Texts without words are always kept.
    """
    return deduplicate_by_cluster(docs.select(COLUMNS), cluster_by_jaccard(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so ``n_chars`` remains valid.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return pseudonymize(docs, get_pseudonym_key(spark)).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving IDs, so each source meets its target.

    Null is treated as a separate source, duplicate rows count individually, and texts without
    words are dropped.
    """
    return apply_mix(docs.select(COLUMNS), build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its chunks into training sequences.

    A null or empty text yields only the end-of-document token, and a long text is split into
    full-length chunks. Each chunk keeps its ``ids``, so
    :func:`prosemill.llm.packing.assemble_sequences` can build the sequences.
    """
    return pack(tokenize_corpus(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory.
    """
    docs = read_corpus(spark, sf_dir, spread=False)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
