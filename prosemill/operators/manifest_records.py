"""Parse raw manifest CSV files into typed records, with a reason for each invalid record.

The input is either a table of ``path`` and full ``body``, or a folder listing. Listed files are
read in chunks, since a single subset's manifest can be gigabytes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    transform,
    when,
)

from prosemill.functions.binding import let
from prosemill.functions.csv_records import (
    ends_with_closing_quote,
    ends_with_line_break,
    split_fields,
    split_records,
)
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.schemas import FILTER_MANIFEST_CSV_SCHEMA, column_names
from prosemill.sources.csv_chunks import read_chunks

_HEADER_COLUMNS = column_names(FILTER_MANIFEST_CSV_SCHEMA)

RECORDS_SCHEMA = f"source_file string, record_number int, kind string, {FILTER_MANIFEST_CSV_SCHEMA}, raw_record string"
BAD_RECORD_KINDS = ("wrong_width", "wrong_type")

_TYPE_PATTERNS = {"int": r"\A[+-]?[0-9]++\z", "boolean": r"(?i)\A(?:true|false)\z"}


def _get_field_specs(fields: Column, schema: str) -> list[tuple[str, str, Column]]:
    """Return the name, type and raw value of each schema field. Empty values become null."""
    raw_values = (get(fields, index) for index in range(len(column_names(schema))))
    values = (when(value != "", value) for value in raw_values)
    return [
        (*field.split(), value)
        for field, value in zip(schema.split(","), values, strict=True)
    ]


def _classify_record(
    fields: Column, schema: str = FILTER_MANIFEST_CSV_SCHEMA
) -> Column:
    type_checks = (
        value.isNull()
        | value.rlike(_TYPE_PATTERNS[data_type]) & value.try_cast(data_type).isNotNull()
        for _, data_type, value in _get_field_specs(fields, schema)
        if data_type != "string"
    )
    return (
        when(size(fields) != len(column_names(schema)), "wrong_width")
        .when(reduce(and_, type_checks, lit(True)), "good")
        .otherwise("wrong_type")
    )


def _with_records(files: DataFrame) -> DataFrame:
    """Return file chunks, each with its ``records`` and its ``first_record`` number."""
    has_body = "body" in files.columns
    chunks = (
        files.withColumn("first_record", lit(0)) if has_body else read_chunks(files)
    )
    return with_pushdown_barrier(
        chunks, "records", split_records(coalesce("body", lit("")))
    )


def split_into_records(files: DataFrame) -> DataFrame:
    """Return one row per raw ``record``, with its ``number`` within the file.

    The header is record 0, and is null for an empty file. The last record is flagged ``cut_off``
    (truncated) if it ends with neither a line break nor a closing quote.
    """
    body, records = col("body"), col("records")
    is_complete = ends_with_line_break(body, records) | ends_with_closing_quote(records)
    index = coalesce("index", lit(0))
    return (
        _with_records(files)
        .withColumn("cut_index", when(~is_complete, size(records) - 1))
        .select("*", posexplode_outer(records).alias("index", "record"))
        .withColumn("number", index + col("first_record"))
        .withColumn("cut_off", index == col("cut_index"))
        .filter(col("record").isNotNull() | (col("number") == 0))
        .drop("body", "records", "first_record", "index", "cut_index")
    )


def parse_records(
    files: DataFrame, schema: str = FILTER_MANIFEST_CSV_SCHEMA, strict: bool = False
) -> DataFrame:
    """Parse manifests with ``schema`` into one row per record, as in :data:`RECORDS_SCHEMA`.

    A ``good`` record has typed fields; any other keeps its raw text. Every file, even an empty one,
    yields exactly one row of kind ``header``. Use ``strict`` for rows that may overwrite others: it
    adds the file's ``modified_at``, and the kind ``cut_off`` for a last record that may be
    truncated even if it parses.
    """
    fields = col("fields")
    kind = when(col("number") == 0, "header").when(
        col("cut_off") & lit(strict), "cut_off"
    )
    fields_df = with_pushdown_barrier(
        split_into_records(files), "fields", split_fields(col("record"))
    )
    is_valid = col("kind") == "good"
    typed_columns = (
        when(is_valid, value.cast(data_type)).alias(name)
        for name, data_type, value in _get_field_specs(fields, schema)
    )
    return fields_df.withColumn(
        "kind", kind.otherwise(_classify_record(fields, schema))
    ).select(
        col("path").alias("source_file"),
        col("number").alias("record_number"),
        "kind",
        *typed_columns,
        when(~is_valid, col("record")).alias("raw_record"),
        *(["modified_at"] if strict else []),
    )


def check_files(files: DataFrame) -> DataFrame:
    """Report each file's header validity, record counts by kind, and completeness."""
    first_record = col("first_record")
    data_records = F.filter("records", lambda _, index: first_record + index > 0)
    kinds = transform(
        data_records, lambda record: let(split_fields(record), _classify_record)
    )
    kind_by_column = {
        "good_records": "good",
        **{kind: kind for kind in BAD_RECORD_KINDS},
    }

    def count_kind(kind: str) -> Column:
        return size(F.filter("kinds", lambda record_kind: record_kind == kind)).cast(
            "bigint"
        )

    chunk_stats = with_pushdown_barrier(_with_records(files), "kinds", kinds).select(
        "path",
        first_record,
        split_fields(get("records", 0))
        .eqNullSafe(lit(_HEADER_COLUMNS))
        .alias("header_ok"),
        *(count_kind(kind).alias(name) for name, kind in kind_by_column.items()),
        ends_with_line_break(col("body"), col("records")).alias("complete"),
    )
    if "body" in files.columns:
        return chunk_stats.drop(first_record)
    return chunk_stats.groupBy("path").agg(
        min_by("header_ok", first_record).alias("header_ok"),
        *(F.sum(name).alias(name) for name in kind_by_column),
        max_by("complete", first_record).alias("complete"),
    )
