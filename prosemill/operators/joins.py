"""Join helpers for skewed keys and for wide rows that are expensive to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from prosemill.operators.execution import get_target_parallelism
from prosemill.sources.scratch import checkpoint

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_MIN_ROWS_PER_SALT = 8

_BROADCAST_THRESHOLD_BYTES = 128 << 20
_BYTES_PER_HASHED_ROW = 64


def salted_left_join(
    left: DataFrame, *lookups: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join lookup tables that are unique on ``key`` to a DataFrame that may be skewed on it.

    The rows of a hot key are salted by ``row_id``, and its lookup row is replicated for each salt.
    A key has fewer salts than rows, so the replicated data is never larger than the result.
    AQE skew join handling does not help here: it skips joins that follow an aggregation.
    """
    num_partitions = get_target_parallelism(left.sparkSession)
    target_salts = least(
        ceil(col("count") / _MIN_ROWS_PER_SALT), lit(4 * num_partitions)
    )
    hot_keys = broadcast(
        left.groupBy(xxhash64(key).alias("_key_hash"))
        .count()
        .filter(col("count") > _MIN_ROWS_PER_SALT)
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select("_key_hash", target_salts.alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_key_hash", xxhash64(key)).join(
            hot_keys, "_key_hash", "left"
        )

    salt = pmod(xxhash64(row_id), num_salts).alias("_salt")
    # A fixed partition count stops AQE from coalescing narrow rows just before the join widens them.
    joined = (
        with_salt_count(left)
        .select(*left.columns, salt)
        .repartition(num_partitions, key, "_salt")
    )
    for lookup in lookups:
        all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        replicated = with_salt_count(lookup).select(*lookup.columns, all_salts)
        # Force a sort-merge join: the planner underestimates compressed text and may broadcast it.
        joined = joined.join(replicated.hint("merge"), [key, "_salt"], "left")
    return joined.drop("_salt")


def materialize_and_check_size(
    df: DataFrame, max_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> tuple[DataFrame, bool]:
    """Materialize a narrow DataFrame and return it with whether it is small enough to broadcast."""
    observation = Observation()
    row_bytes = octet_length(concat_ws("", *df.columns)) + _BYTES_PER_HASHED_ROW
    materialized = checkpoint(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    return materialized, (observation.get["bytes"] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, columns: str | list[str], max_bytes: int = _BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize the given narrow columns, with a broadcast hint if they fit in ``max_bytes``.

    Joining against the broadcast result filters files or texts without shuffling them. A larger
    result falls back to a regular join. Spark cannot make this choice itself, because it only
    learns the size after shuffling both sides.
    """
    materialized, is_small = materialize_and_check_size(df.select(columns), max_bytes)
    return broadcast(materialized) if is_small else materialized
