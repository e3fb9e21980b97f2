"""PDF page splitting, validation and text extraction, with one decode per file and no shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    forall,
    lit,
    posexplode,
    transform,
    when,
)

from prosemill.functions.paths import is_pdf, strip_file_scheme
from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.functions.text import has_text
from prosemill.operators.execution import with_pushdown_barrier
from prosemill.sources.folder_scan import with_content


@dataclass(frozen=True)
class PageBounds:
    """Inclusive page count range, used to exclude cover pages and book-length volumes."""

    min_pages: int = 3
    max_pages: int = 499

    def contain(self, page_count: Column) -> Column:
        """Return whether a page count is within the bounds."""
        return (page_count >= self.min_pages) & (page_count <= self.max_pages)


def filter_pdf_files(files: DataFrame, any_case: bool = True) -> DataFrame:
    """Keep files with a ``.pdf`` extension, matched case-insensitively if ``any_case`` is set."""
    return files.filter(is_pdf(col("path"), any_case))


def _with_pages(files: DataFrame, decoder: Decoder) -> DataFrame:
    """Add ``_pages``, which is null for an unreadable file."""
    pages = decoder.split_pages(col("content"))
    return with_pushdown_barrier(with_content(files), "_pages", pages)


def _page_count() -> Column:
    return coalesce(array_size("_pages"), lit(0))


def extract_pages(files: DataFrame, decoder: Decoder = PLAIN_DECODER) -> DataFrame:
    """Return one row per page of each readable file. ``page_text`` is null for a damaged page."""
    pages = _with_pages(files, decoder).select(
        "path", posexplode("_pages").alias("index", "page")
    )
    decoded = pages.withColumn("page_text", decoder.page_text(col("page")))
    return decoded.select(
        "path",
        (col("index") + 1).alias("page_number"),
        col("page_text").isNull().alias("damaged"),
        "page_text",
    )


def extract_page_texts(files: DataFrame, decoder: Decoder = PLAIN_DECODER) -> DataFrame:
    """Return ``path`` and ``page_texts`` for each readable file with no damaged pages."""
    texts = transform("_pages", lambda page: decoder.page_text(page))
    decoded = with_pushdown_barrier(
        _with_pages(files, decoder), "page_texts", texts
    ).select("path", "page_texts")
    return decoded.filter(forall("page_texts", lambda text: text.isNotNull()))


def count_pages(files: DataFrame, decoder: Decoder = PLAIN_DECODER) -> DataFrame:
    """Add ``page_count``, which is 0 for an unreadable file."""
    return (
        _with_pages(files, decoder)
        .withColumn("page_count", _page_count())
        .drop("_pages")
    )


def validate(files: DataFrame, decoder: Decoder = PLAIN_DECODER) -> DataFrame:
    """Add ``status`` and ``is_valid``.

    A file is ``valid`` if a page with text precedes any damaged page. Otherwise its status is
    ``unreadable``, ``no_pages``, ``damaged`` or ``no_text`` (e.g. blank and image-only scans).
    """

    def check_page(found_text: Column, page: Column) -> Column:
        # Short-circuit on true (text found) or null (damaged), so later pages are not decoded.
        return when(~found_text, has_text(decoder.page_text(page))).otherwise(
            found_text
        )

    def to_status(found_text: Column) -> Column:
        return (
            when(found_text, "valid")
            .when(found_text.isNull(), "damaged")
            .otherwise("no_text")
        )

    status = (
        when(col("_pages").isNull(), "unreadable")
        .when(_page_count() == 0, "no_pages")
        .otherwise(aggregate("_pages", lit(False), check_page, to_status))
    )
    validated = with_pushdown_barrier(
        _with_pages(files, decoder), "status", status
    ).drop("_pages")
    return validated.withColumn("is_valid", col("status") == "valid")


def extract_text(
    files: DataFrame,
    decoder: Decoder = PLAIN_DECODER,
    only_within: PageBounds | None = None,
) -> DataFrame:
    """Add ``readable``, ``page_count``, ``ocr_text`` and ``error``.

    ``ocr_text`` is the embedded text layer with a newline after every page, or an error message.
    If ``only_within`` is set, files outside those bounds keep their row, but their pages are not
    decoded and their ``ocr_text`` is null.
    """
    in_bounds = lit(True) if only_within is None else only_within.contain(_page_count())
    page_texts = transform(
        "_pages", lambda page: concat(decoder.page_text(page), lit("\n"))
    )
    decoded = _with_pages(files, decoder).withColumn(
        "_texts", when(in_bounds, page_texts)
    )

    has_damaged_page = exists("_texts", lambda text: text.isNull())
    readable = col("_pages").isNotNull()
    error = when(~readable, "unreadable file").when(has_damaged_page, "damaged page")
    local_path = strip_file_scheme(col("path"))
    error_message = concat(lit("Error processing "), local_path, lit(": "), error)
    text = when(in_bounds, coalesce(error_message, array_join("_texts", "")))
    new_columns = {
        "readable": readable,
        "page_count": _page_count(),
        "ocr_text": text,
        "error": error,
    }
    return decoded.withColumns(new_columns).drop("_pages", "_texts")
