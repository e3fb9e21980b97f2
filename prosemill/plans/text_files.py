"""Convert a folder of markup files to a folder of plain text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    sha2,
    when,
)

from prosemill.functions import markup
from prosemill.functions.paths import file_name, stem
from prosemill.functions.text import decode_utf8
from prosemill.operators.ocr_jobs import download_succeeded
from prosemill.plans.results import JobResult, finalize_job
from prosemill.session import limit_arrow_batch_size
from prosemill.sources.file_sink import WRITE_RESULT_SCHEMA, write_files
from prosemill.sources.folder_scan import list_folder, read_bytes, with_content
from prosemill.sources.scratch import materialize
from prosemill.sources.storage import METADATA_FOLDER, join_path
from prosemill.sources.stored_table import StoredTable

_WRITE_RECEIPT_SCHEMA = f"pdf_id string, output_name string, {WRITE_RESULT_SCHEMA}"
_BRACE_JOURNAL_SCHEMA = "pdf_id string, sha256 string, groups_removed bigint"


def read_text_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read each file with the given extension into ``body``, using its stem as ``pdf_id``."""
    name = file_name(col("path"))
    files = list_folder(spark, folder).filter(
        name == concat(stem(name), lit(extension))
    )
    return with_content(files).select(
        stem(name).alias("pdf_id"), decode_utf8(col("content")).alias("body")
    )


def _write_texts(texts: DataFrame, folder: str, extension: str = ".txt") -> DataFrame:
    """Lazily write each ``text`` to ``<pdf_id><extension>``, overwriting any existing file."""
    files = texts.select(
        "pdf_id",
        concat("pdf_id", lit(extension)).alias("output_name"),
        col("text").cast("binary").alias("content"),
    )
    return write_files(files, folder, col("output_name"), replace=True)


def _store_receipts(job_name: str, folder: str, receipts: DataFrame) -> JobResult:
    receipts_table = StoredTable(
        receipts.sparkSession,
        join_path(folder, METADATA_FOLDER, "written"),
        _WRITE_RECEIPT_SCHEMA,
    )
    with limit_arrow_batch_size(receipts.sparkSession):
        result_df = receipts_table.commit(receipts)
    file_count, set_aside_count = result_df.agg(
        count("stored_path"), count_if("set_aside")
    ).first()
    return finalize_job(
        job_name, folder, result_df, files=file_count, set_aside=set_aside_count
    )


def save_markdown_files(downloads: DataFrame, destination: str) -> JobResult:
    """Write each successful download to ``<pdf_id>.md`` for manual review and external tools."""
    texts = downloads.filter(download_succeeded()).withColumnRenamed("body", "text")
    return _store_receipts("save", destination, _write_texts(texts, destination, ".md"))


def _clean_files(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    extension: str,
    rules: Sequence[markup.Rule],
) -> JobResult:
    if not isinstance(source, DataFrame):
        source = read_text_files(spark, source, extension)
    texts = source.select("pdf_id", markup.clean_file(col("body"), rules).alias("text"))
    return _store_receipts("clean", destination, _write_texts(texts, destination))


def clean_markdown_files(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    rules: Sequence[markup.Rule] = markup.MARKDOWN_RULES,
) -> JobResult:
    """Write a cleaned text file per ``.md`` file in a folder, or per ``(pdf_id, body)`` row."""
    return _clean_files(spark, source, destination, ".md", rules)


def clean_mmd_files(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    rules: Sequence[markup.Rule] = markup.MMD_RULES,
) -> JobResult:
    """Write a cleaned text file per ``.mmd`` file in a folder, or per ``(pdf_id, body)`` row."""
    return _clean_files(spark, source, destination, ".mmd", rules)


def with_written_text(receipts: DataFrame) -> DataFrame:
    """Add ``clean_text`` to a cleaning job's result rows by reading back the written files."""
    return receipts.withColumn(
        "clean_text", read_bytes(col("stored_path")).cast("string")
    )


def remove_braces_in_place(
    spark: SparkSession, folder: str, written: DataFrame | None = None
) -> JobResult:
    """Strip the innermost brace groups from every ``.txt`` file in a folder, exactly once.

    A second pass would remove the next nesting level. To keep reruns idempotent, each output's hash
    is journaled before its file is overwritten, and files that match their journaled hash are
    skipped. The result rows include all texts, even those processed by earlier runs.

    Pass a cleaning job's result rows as ``written`` to process only those files, without listing
    the folder.
    """
    journal = StoredTable(
        spark,
        join_path(folder, METADATA_FOLDER, "brace_journal"),
        _BRACE_JOURNAL_SCHEMA,
    )
    if written is None:
        texts = read_text_files(spark, folder, ".txt")
    else:
        texts = with_written_text(written).select(
            "pdf_id", col("clean_text").alias("body")
        )
    body = col("body")
    is_new = col("earlier").isNull()
    previously_removed = F.max("groups_removed").alias("earlier")
    processed_df = journal.read().groupBy("pdf_id", "sha256").agg(previously_removed)
    stripped_df = (
        texts.withColumn("sha256", sha2(body, 256))
        .join(processed_df, ["pdf_id", "sha256"], "left")
        .select(
            "pdf_id",
            when(is_new, markup.remove_braces(body))
            .otherwise(body)
            .alias("final_text"),
            coalesce("earlier", markup.count_brace_groups(body)).alias(
                "groups_removed"
            ),
            is_new.alias("is_new"),
        )
    )
    result_df = materialize(stripped_df, "stripped-texts")
    changed_df = result_df.filter(col("is_new") & (col("groups_removed") > 0))
    journal.commit(changed_df.withColumn("sha256", sha2("final_text", 256)))
    with limit_arrow_batch_size(changed_df.sparkSession):
        replaced_count = _write_texts(
            changed_df.withColumnRenamed("final_text", "text"), folder
        ).count()
    return finalize_job(
        "remove_braces", folder, result_df.drop("is_new"), replaced=replaced_count
    )
