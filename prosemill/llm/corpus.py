"""Corpus table readers and production settings shared by the queries and the pipeline."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from prosemill.llm.mixing import plan_mix, cyclic_weights
from prosemill.llm.tokenizing import tokenize, resolve_tokenizer_path
from prosemill.sources.storage import escape_glob
from prosemill.sources.tables import get_table_location

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.prosemill.pseudonym.secret"
INSECURE_DEFAULT_KEY = "public key for trial runs"

_SPLIT_BYTES = 4 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the table is too small to give each core an input split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(num_cores) if size_bytes < num_cores * _SPLIT_BYTES else df


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read a table and conform it to ``schema``, regardless of the type widths it was written with."""
    df = spark.read.parquet(escape_glob(get_table_location(data_dir, name)))
    return df.to(StructType.fromDDL(schema))


def read_corpus(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs if ``spread`` is true.

    Callers that shuffle immediately do not need the repartition.
    """
    df = _read(spark, data_dir, "documents", DOCUMENTS_SCHEMA)
    return repartition_if_small(df) if spread else df


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, which covers a subset of the documents."""
    return _read(spark, data_dir, "labels", LABELS_SCHEMA)


def held_out(folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` belongs to the fold held out from training."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and return an insecure default."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
        stacklevel=2,
    )
    return INSECURE_DEFAULT_KEY


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan document copies for source weights 3, 1, 2, ... and a budget of 1.5 times the corpus."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS)


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with its ``ids`` and their checksum."""
    chunks = tokenize(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
