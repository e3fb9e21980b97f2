"""Size-bounded samples of labelled texts for training the small models."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from prosemill.llm.expressions import literal_array, text_or_empty

MAX_LABELS = 1_000

# Large enough to fill a sample even if 90% of the rows are duplicates.
_OVERSAMPLE_MARGIN = 12


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a sample: at most ``rows`` untruncated texts, totalling at most ``text_bytes``."""

    rows: int
    text_bytes: int


def count_by_label(df: DataFrame) -> dict:
    """Return the row count for each ``label``."""
    counts = df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    return dict(counts)


def sample_balanced(df: DataFrame, label_counts: dict, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows, roughly round-robin by label in ``key`` order.

    The key is a 64-bit hash. A rare label contributes all its rows, and the other labels share the
    remainder. Rows with a high expected rank are filtered out at the scan, so the shuffle size does
    not grow with the corpus.
    """
    count_map = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )
    expected_rank = (col("key") / 2.0**64 + 0.5) * count_map[col("label")]
    candidates = df.filter(expected_rank <= _OVERSAMPLE_MARGIN * sample_size).distinct()
    return candidates.orderBy(expected_rank, "key").limit(sample_size)


def sample_texts(
    docs: DataFrame, label: Column, limits: SampleLimits
) -> tuple[pa.Array, list]:
    """Return distinct texts and their non-null labels, approximately balanced by label.

    Sampling uses a hash of the text and label, so it is independent of ids, row order and
    partitioning, and duplicates do not make a text more likely to be selected. A text is skipped,
    never truncated, if it exceeds a quarter of the per-label byte budget or the remaining budget.
    """
    labelled = docs.select(text_or_empty().alias("text"), label.alias("label"))
    labelled = labelled.filter(col("label").isNotNull()).withColumn(
        "key", xxhash64("text", "label")
    )
    if not (label_counts := count_by_label(labelled)):
        return pa.array([], pa.string()), []

    text_sizes = labelled.select("key", "label", octet_length("text").alias("size"))
    text_sizes = text_sizes.filter(
        col("size") <= limits.text_bytes // (4 * len(label_counts))
    )
    selected_keys = []
    remaining_bytes = limits.text_bytes
    for key, _, size in sample_balanced(
        text_sizes, label_counts, limits.rows
    ).collect():
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = docs.sparkSession.range(1).select(
        explode(literal_array(selected_keys)).alias("key")
    )
    sample = (
        labelled.join(broadcast(keys_df), "key").distinct().toArrow().sort_by("key")
    )
    return sample["text"].combine_chunks(), sample["label"].to_pylist()
