"""Load a job's input manifest from a DataFrame or from strictly validated CSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    ltrim,
    regexp_extract,
    shiftrightunsigned,
    substr,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from prosemill.functions.csv_records import split_fields
from prosemill.operators.manifest_records import parse_records, split_into_records
from prosemill.schemas import (
    FILTER_MANIFEST_CSV_SCHEMA,
    TEXT_MANIFEST_CSV_SCHEMA,
    column_names,
)
from prosemill.sources.folder_scan import list_file, list_folder
from prosemill.sources.scratch import materialize
from prosemill.sources.storage import (
    METADATA_FOLDER,
    join_path,
    is_folder,
    qualify_path,
)
from prosemill.sources.stored_table import StoredTable
from prosemill.sources.task_io import FileSystems

_BAD_RECORD_SCHEMA = (
    "source_file string, record_number int, reason string, raw_record string"
)
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class Manifest(NamedTuple):
    """A manifest's valid rows and the number of quarantined CSV records."""

    rows: DataFrame
    bad_records: int = 0

    @property
    def losses(self) -> dict[str, int]:
        """The quarantined record count for the job report, or an empty dict if all were valid."""
        return {"quarantined": self.bad_records} if self.bad_records else {}


def list_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """List a single file, or the ``*.csv`` files in a folder and its ``subset_id=<k>`` folders."""
    if not is_folder(spark, location):
        return list_file(spark, location)
    relative_path = substr(
        "path", lit(len(join_path(qualify_path(spark, location), "")) + 1)
    )
    is_part_file = relative_path.rlike(r"\A(subset_id=[^/]*/)?[^/]*\.csv\z")
    return list_folder(spark, location, recursive=True).filter(is_part_file)


def detect_manifest_schema(files_df: DataFrame) -> str:
    """Return the text or filter manifest schema, based on the largest CSV file's header."""
    for row in files_df.orderBy(desc("length"), "path").take(1):
        file_system, path = FileSystems().resolve(row.path)
        with file_system.open(path) as file:
            if b"md_extraction_result" in file.read(100).partition(b"\n")[0]:
                return TEXT_MANIFEST_CSV_SCHEMA
    return FILTER_MANIFEST_CSV_SCHEMA


def get_bad_record_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of CSV records rejected by jobs writing to ``output``, with the reasons."""
    return StoredTable(
        spark, join_path(output, METADATA_FOLDER, "bad_records"), _BAD_RECORD_SCHEMA
    )


def open_manifest(
    spark: SparkSession, source: str | DataFrame, schema: str, output: str
) -> Manifest:
    """Wrap a DataFrame unchanged, or parse CSV files and add the stored manifest's extra columns.

    Field values are preserved exactly, including line endings. Records that are truncated, have the
    wrong field count or have a type mismatch (such as a repeated header) are quarantined in
    :func:`get_bad_record_table`. A header that does not match ``schema`` raises ``ValueError``, so
    one manifest type is never read as another.

    ``written_at`` is the file's modification time. ``subset_id`` comes from the file's
    ``subset_id=<k>`` folder or each path's ``subset_<k>`` folder, and defaults to 0. Multi-line CSV
    does not support column pruning, so it is parsed once and materialized as Parquet.
    """
    if isinstance(source, DataFrame):
        return Manifest(source)
    columns = column_names(schema)
    kind = col("kind")
    records_df = materialize(
        parse_records(list_csv_files(spark, source), schema, True), "manifest"
    )

    # Accept any prefix: an interrupted writer can leave a truncated or empty header.
    header = translate("raw_record", f'"\r{_BYTE_ORDER_MARK}', "")
    is_header_mismatch = (kind == "header") & ~lit(",".join(columns)).startswith(header)
    is_bad = ~kind.isin("good", "header")
    first_mismatch = F.min(when(is_header_mismatch, col("source_file")))
    mismatched_file, bad_count = records_df.agg(
        first_mismatch, count_if(is_bad)
    ).first()
    if mismatched_file:
        raise ValueError(f"the header of {mismatched_file} is not {','.join(columns)}")
    if bad_count:
        quarantine = get_bad_record_table(spark, output)
        bad_df = records_df.filter(is_bad).withColumnRenamed("kind", "reason")
        quarantine.commit(
            quarantine.unseen(bad_df, "source_file", "record_number", "raw_record")
        )

    base_row_id = shiftrightunsigned(xxhash64("source_file", "modified_at"), 2)
    subset_id_candidates = (
        regexp_extract("source_file", r"/subset_id=(\d+)/", 1).try_cast("bigint"),
        regexp_extract("pdf_path", r"/subset_(\d+)/", 1).try_cast("bigint"),
    )
    valid_df = records_df.filter(kind == "good").select(
        (base_row_id + col("record_number")).alias("row_id"),
        coalesce(*subset_id_candidates, lit(0)).alias("subset_id"),
        col("modified_at").alias("written_at"),
        *columns,
    )
    return Manifest(valid_df, bad_count)


def read_work_list(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``pdf_path`` column from CSV files, ignoring any other columns."""
    records_df = split_into_records(list_csv_files(spark, location)).filter(
        col("record").isNotNull()
    )
    fields = split_fields(ltrim("record", lit(_BYTE_ORDER_MARK))).alias("fields")
    records_df = materialize(records_df.select("path", "number", fields), "work-list")
    column_position = array_position("fields", "pdf_path").cast("int").alias("place")
    headers_df = records_df.filter(col("number") == 0).select("path", column_position)
    if invalid_header := headers_df.filter(col("place") == 0).first():
        raise ValueError(f"{invalid_header.path} has no pdf_path column")
    data_df = records_df.filter(col("number") > 0).join(headers_df, "path")
    return data_df.select(try_element_at("fields", "place").alias("pdf_path"))
