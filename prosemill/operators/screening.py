"""Single-pass file screening: page count check, text extraction and language classification."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators.documents import PageBounds, extract_text
from prosemill.schemas import FILTER_MANIFEST_CSV_SCHEMA, column_names

SCREENED_SCHEMA = (
    f"{FILTER_MANIFEST_CSV_SCHEMA}, readable boolean, within_bounds boolean, error string,"
    " verdict_basis string"
)


class LanguageJudge(Protocol):
    """Interface for language classifiers. See :mod:`prosemill.services.judges`."""

    def judge(self, documents_df: DataFrame) -> DataFrame:
        """Add ``is_relevant`` and ``verdict_basis``.

        Input rows have ``pdf_path``, ``ocr_text`` and ``error``, which is set when ``ocr_text`` is
        not actual document text.
        """


@runtime_checkable
class SupportsPathPreparation(Protocol):
    """A judge that can prepare for a run using only file paths, before any file is decoded."""

    def restricted_to(self, files_df: DataFrame) -> LanguageJudge:
        """Return a judge scoped to these files that produces the same verdicts for them."""


@dataclass(frozen=True)
class Screening:
    """Configuration for a filter run."""

    judge: LanguageJudge
    bounds: PageBounds = PageBounds()
    decoder: Decoder = PLAIN_DECODER

    def apply(self, files_df: DataFrame) -> DataFrame:
        """Screen the files and return one row per file, with the :data:`SCREENED_SCHEMA` columns.

        Files outside the page bounds are retained for reporting. Their text is not extracted,
        which avoids the decoding cost and ensures they are never sent to a model.
        """
        documents_df = extract_text(
            files_df, self.decoder, only_within=self.bounds
        ).drop("content")
        documents_df = documents_df.withColumn(
            "within_bounds", self.bounds.contain(col("page_count"))
        )
        judge = self.judge
        if isinstance(judge, SupportsPathPreparation):
            judge = judge.restricted_to(files_df)
        classified_df = judge.judge(documents_df.withColumnRenamed("path", "pdf_path"))
        within_bounds = col("within_bounds")
        return classified_df.withColumns(
            {
                name: when(within_bounds, col(name))
                for name in ("is_relevant", "verdict_basis")
            }
        )


def to_filter_manifest(screened_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the filter manifest: all files within the page bounds, regardless of verdict."""
    columns = [*column_names(FILTER_MANIFEST_CSV_SCHEMA), *extra_columns]
    return screened_df.filter("within_bounds").select(columns)


def summarize_screening(screened_df: DataFrame) -> DataFrame:
    """Return one row counting the files remaining after each step and the failed model calls."""
    return screened_df.agg(
        count("*").alias("listed"),
        count_if("readable").alias("readable"),
        count_if("within_bounds").alias("within_bounds"),
        count_if(col("within_bounds") & col("error").isNull()).alias("extracted"),
        count_if(col("verdict_basis") == "failed").alias("failed_calls"),
        count_if("is_relevant").alias("relevant"),
    )
