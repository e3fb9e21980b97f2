"""Small corpora and helpers for testing the training-data operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, spark_partition_id

from prosemill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.support import make_arrow_table, make_df

LONG_TEXT = " ".join(f"w{number % 50_021}" for number in range(150_000))

# Nulls in every column, texts without words, a very long text, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\r\n", "en", None, 4),
    (4, "the same few words", "en", "a", 18),
    (4, "the same few words", "en", "a", 18),
    (5, LONG_TEXT, None, "b", len(LONG_TEXT)),
    (6, "12 \0 ... 📄", "en", "b", 10),
    (None, "a row without an id", "en", "b", 19),
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "_cell _position _run _tie _result _turn _key _copies _rows shard slot size score predicted"
    " label key id digest group share node draw copies target row found owner length offset"
    " n_words kept lang_pred n_pii component_id name weight"
).split()


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Create documents with ids 0, 1, 2, ... and optional per-row ``lang`` and ``source`` values."""
    texts = list(texts)
    lang, source = (
        columns.get(name, [None] * len(texts)) for name in ("lang", "source")
    )
    rows = [
        (n, text, lang[n], source[n], len(text or "")) for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create the edge-case documents, with extra columns of conflicting names and types."""
    extra_columns = {
        name: create_map(lit("extra"), lit(1))
        for name in [*_CONFLICTING_COLUMNS, "a.b"]
    }
    return make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(extra_columns)


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple] = ()) -> str:
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), data_dir / "labels.parquet")
    return str(data_dir)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def compute_max_partition_share(result: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of ``result``."""
    partition_ids = result.select("*", spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    return max(Counter(partition_ids.to_pylist()).values()) / len(partition_ids)


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
