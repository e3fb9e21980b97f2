"""Read corpus tables from a data folder containing one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from prosemill.schemas import TABLE_SCHEMAS
from prosemill.sources.storage import join_path, escape_glob


def get_table_location(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return join_path(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_location(data_dir, name)
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to process, with at least one partition per core."""
    return use_all_cores(read_table(spark, data_dir, name))


def read_parquet_files(
    spark: SparkSession, uris: Iterable[str], schema: str | StructType
) -> DataFrame:
    """Read exactly the files at these Spark-reported URIs, even if they have special characters."""
    return spark.read.schema(schema).parquet(
        *(escape_glob(unquote(uri)) for uri in uris)
    )


def use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than there are cores.

    Spark sizes splits by compressed bytes, which underestimates the cost of decoding and cleaning.
    A large input already has enough splits and is returned unchanged, avoiding a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
