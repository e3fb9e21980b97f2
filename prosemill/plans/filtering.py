"""Jobs that build the filter manifest from a folder of PDFs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators.documents import PageBounds, count_pages, filter_pdf_files
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.repeats import deduplicate_by_content
from prosemill.operators.screening import (
    SCREENED_SCHEMA,
    LanguageJudge,
    Screening,
    to_filter_manifest,
    summarize_screening,
)
from prosemill.operators.verdicts import find_unresolved_documents
from prosemill.plans.results import JobResult, finalize_job
from prosemill.reports.totals import total
from prosemill.schemas import FILTER_MANIFEST_CSV_SCHEMA
from prosemill.services.judges import HostedModel
from prosemill.sources.csv_files import write_csv
from prosemill.sources.folder_scan import open_files
from prosemill.sources.manifests import open_manifest, read_work_list
from prosemill.sources.scratch import checkpoint
from prosemill.sources.storage import join_path
from prosemill.sources.stored_table import StoredTable, UpsertedTable

_VERDICTS_SCHEMA = (
    "row_id bigint, pdf_path string, is_relevant boolean, verdict_basis string"
)


def screened_table(spark: SparkSession, output: str) -> UpsertedTable:
    """Return the table of all screened files, including each one's error and verdict basis."""
    return UpsertedTable(
        spark, join_path(output, "screened"), SCREENED_SCHEMA, key="pdf_path"
    )


def build_filter_manifest(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    screening: Screening,
    work_list: str | None = None,
) -> JobResult:
    """Screen a folder's ``*.pdf`` files, and write ``filter_manifest.csv`` below ``output``.

    Only the page gate drops a file from the manifest. Unreadable files and failed model calls fail
    nothing, and are on record in the :func:`screened_table`.

    A ``work_list`` is a CSV with a ``pdf_path`` column. Only the files it names are screened, and a
    hosted model is asked again about those that lack a real answer. Their rows replace their
    earlier ones in the output; all other rows stay, and the report covers them all.
    """
    files_df = filter_pdf_files(open_files(spark, source), any_case=False)
    table = screened_table(spark, output)
    if work_list:
        requested_paths_df = broadcast_if_small(
            read_work_list(spark, work_list).toDF("path"), "path"
        )
        if isinstance(screening.judge, HostedModel):
            screening = replace(
                screening, judge=replace(screening.judge, retry_unsettled=True)
            )
        table.upsert(
            screening.apply(files_df.join(requested_paths_df, "path", "left_semi"))
        )
        screened_df = table.latest()
    else:
        screened_df = table.replace(screening.apply(files_df))
    manifest_df = to_filter_manifest(screened_df)
    write_csv(manifest_df, join_path(output, "filter_manifest.csv"))
    return finalize_job(
        "filter",
        output,
        manifest_df,
        **summarize_screening(screened_df).first().asDict(),
    )


def judge_manifest(
    spark: SparkSession, manifest: str | DataFrame, output: str, judge: LanguageJudge
) -> JobResult:
    """Reclassify a filter manifest's text without reading the PDFs, and store the ``verdicts``."""
    input_manifest = open_manifest(spark, manifest, FILTER_MANIFEST_CSV_SCHEMA, output)
    null_error = lit(None).cast("string").alias("error")
    texts_df = input_manifest.rows.select("row_id", "pdf_path", "ocr_text", null_error)
    table = StoredTable(
        spark, join_path(output, "verdicts"), _VERDICTS_SCHEMA, narrow=True
    )
    verdicts_df = table.commit(judge.judge(texts_df))
    counts_df = verdicts_df.agg(
        count("*").alias("judged"),
        count_if(col("verdict_basis") == "failed").alias("failed_calls"),
        count_if("is_relevant").alias("relevant"),
    )
    return finalize_job(
        "judge",
        output,
        verdicts_df,
        **counts_df.first().asDict(),
        **input_manifest.losses,
    )


def list_unsettled_files(
    spark: SparkSession,
    source: str | DataFrame,
    replies: DataFrame,
    output: str,
    bounds: PageBounds = PageBounds(),
    decoder: Decoder = PLAIN_DECODER,
) -> JobResult:
    """Write ``work_list.csv``: files within the page bounds with no valid verdict in ``replies``."""
    page_counts_df = count_pages(
        filter_pdf_files(open_files(spark, source), any_case=False), decoder
    )
    within_bounds_df = page_counts_df.filter(
        bounds.contain(col("page_count"))
    ).withColumnRenamed("path", "pdf_path")
    unresolved_df = checkpoint(
        find_unresolved_documents(
            within_bounds_df.select("pdf_path", "page_count"), replies
        )
    )
    return finalize_job(
        "unsettled",
        output,
        unresolved_df,
        files=write_csv(unresolved_df, join_path(output, "work_list.csv")),
    )


def list_distinct_files(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    decoder: Decoder = PLAIN_DECODER,
) -> JobResult:
    """List one ``*.pdf`` file per content in ``distinct_files.csv``, which is a work list."""
    files_df = filter_pdf_files(open_files(spark, source), any_case=False)
    deduplicated_df = checkpoint(deduplicate_by_content(files_df, decoder))
    distinct_count = write_csv(deduplicated_df, join_path(output, "distinct_files.csv"))
    totals = deduplicated_df.agg(
        *(total(name).alias(name) for name in ("files", "pages_saved"))
    ).first()
    return finalize_job(
        "dedupe", output, deduplicated_df, distinct=distinct_count, **totals.asDict()
    )
