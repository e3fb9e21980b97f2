"""Queries that run the operators with production settings on the full ``documents`` table.

Each query takes ``(spark, data_dir)``. :mod:`.queries_sql` has DuckDB SQL versions of some of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from prosemill.llm import quality
from prosemill.llm.corpus import (
    SEQUENCE_TOKENS,
    held_out,
    build_mix_plan,
    get_pseudonym_key,
    read_corpus,
    read_labels,
    tokenize_corpus,
)
from prosemill.llm.expressions import array_length
from prosemill.llm.fingerprints import cluster_by_edit_distance
from prosemill.llm.jaccard_join import cluster_by_jaccard
from prosemill.llm.language_id import identify_language, train_language_model
from prosemill.llm.packing import pack
from prosemill.llm.pseudonyms import pseudonymize
from prosemill.llm.secret_scan import BASE_DETECTORS, scan_secrets
from prosemill.llm.sharding import assign_shards
from prosemill.llm.toxicity import score_toxicity, train_toxicity_model

NUM_SHARDS = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", held_out(folds=3, fold=1)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    columns = ("doc_id", "held_out", "lang_pred", "score", "ambiguous")
    return identify_language(docs, model).select(*columns)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum that readers can verify.

    ``law`` names the balancing criterion: row counts. Shard loads are bounded, so the shard does not
    depend on the id alone, and ``grown_shard`` (the assignment with one more shard) is always null.
    """
    content = coalesce("text", lit("")).cast("binary")
    entries = read_corpus(spark, data_dir, spread=False).select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(entries, NUM_SHARDS).select(
        *entries.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replaced spans."""
    pseudonymized = pseudonymize(read_corpus(spark, data_dir), get_pseudonym_key(spark))
    return pseudonymized.select("doc_id", "text", "n_pii", "pii_spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of their five-word shingles."""
    return cluster_by_jaccard(read_corpus(spark, data_dir, spread=False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` fifth."""
    docs = read_corpus(spark, data_dir)
    is_held_out = held_out(folds=5, fold=0)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` lists, with counts by kind and verdict.

    ``spans`` holds all findings of the base detectors, plus those of the other detectors that are
    neither examples nor placeholders. ``base_sha256`` is a hash of the base findings only.
    """
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def count_findings(field: str, value: str) -> Column:
        return array_length(F.filter("findings", lambda f: f[field] == value)).alias(
            f"n_{value}"
        )

    def format_spans(*verdicts: str) -> Column:
        included = F.filter(
            "findings", lambda f: f.kind.isin(base_kinds) | f.verdict.isin(*verdicts)
        )
        spans = transform(
            included, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        sha2(format_spans(), 256).alias("base_sha256"),
        format_spans("owner_specific", "shared").alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("owner_specific", "example")
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's pieces in packed sequences of 2,048 tokens."""
    return pack(
        tokenize_corpus(read_corpus(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the production data mix samples from each document."""
    columns = ("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    return build_mix_plan(read_corpus(spark, data_dir)).select(*columns)


def edit_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose edit distance is at most 5%."""
    return cluster_by_edit_distance(read_corpus(spark, data_dir, spread=False))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics and its verdicts under the base and current policies."""
    quality_table = quality.build_quality_table(read_corpus(spark, data_dir))
    base_failed = ~quality.passes_policy(col("failure_bits"), quality.BASE_POLICY)
    return quality.apply_policy(quality_table).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of dropping each quality rule, or making it fatal, under each policy."""
    return quality.ablate_rules(
        quality.build_quality_table(read_corpus(spark, data_dir))
    )
