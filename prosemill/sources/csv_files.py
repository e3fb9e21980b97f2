"""Read and write UTF-8 CSV with a header, preserving line breaks, quotes and outer whitespace."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from prosemill.sources.storage import join_path, list_names

# Quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed. Without
# charToEscapeQuoteEscaping, the reader treats NUL as an escape character and drops it.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-\d+-.*\.csv|_SUCCESS)(\.crc)?|_temporary")


def write_csv(df: DataFrame, folder: str, partition_by: str | None = None) -> int:
    """Write one CSV part file per task, overwriting any previous export, and return the row count.

    Raises ``FileExistsError`` if the folder contains anything else, so a mistyped path cannot cause
    data loss. Call ``df.repartition(1)`` first to write a small table as a single file.
    """
    _require_only_spark_output(df.sparkSession, folder, partition_by)
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    # Quote every field to preserve a lone CR and keep a single-null row from becoming an empty line.
    writer = observed_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, lineSep="\n"
    ).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.csv(folder)
    return observation.get["rows"]


def _require_only_spark_output(
    spark: SparkSession, folder: str, partition_by: str | None
) -> None:
    for name in list_names(spark, folder):
        if partition_by and name.startswith(f"{partition_by}="):
            _require_only_spark_output(spark, join_path(folder, name), None)
        elif not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"{folder} holds {name!r}, which is not part of a CSV export"
            )


def read_csv(
    spark: SparkSession, location: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read the output of :func:`write_csv` back unchanged. Empty fields are read as null.

    ``location`` may be a glob, and the header must match the schema. For CSV from any other writer,
    use :mod:`prosemill.sources.manifests`: Spark's reader accepts a truncated record as a row, and
    can convert CRLF inside a field to LF.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(location, schema)
