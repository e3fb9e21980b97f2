"""Helpers to avoid recomputing expensive columns and to control parallelism."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of recomputing.

    Catalyst pushes a filter below a plain projection by inlining the expression, which would
    decode or clean each document twice. The generator used here blocks that pushdown, while
    filters on other columns still reach the scan.
    """
    return df.withColumn(name, explode(array(value)))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def coalesce_scan_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a scan's input splits, without a shuffle, before a top-k or sketch aggregation.

    Those operations merge one partial result per task on a single node. With a task for each of a
    million splits, the partial results would add up to nearly the whole column.
    """
    return df.coalesce(get_target_parallelism(df.sparkSession))
