"""Reports on scraped and collated files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    when,
)

from prosemill.functions.paths import (
    file_name,
    directory_prefix,
    is_pdf,
    strip_file_scheme,
)
from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.functions.text import char_count, count_occurrences
from prosemill.operators.documents import PageBounds, extract_text, validate
from prosemill.operators.execution import coalesce_scan_partitions
from prosemill.reports.totals import aggregate_to_rows, total
from prosemill.sources.folder_scan import with_content


def summarize_collation_by_site(
    files_df: DataFrame, decoder: Decoder = PLAIN_DECODER
) -> DataFrame:
    """Count each site's files and PDFs, and the files and bytes that collation copies."""
    is_candidate = is_pdf(col("path"))
    candidate_content = when(is_candidate, col("content"))
    validated_df = validate(
        with_content(files_df).withColumn("content", candidate_content), decoder
    )
    return validated_df.groupBy("site").agg(
        count("*").alias("files"),
        count_if(is_candidate).alias("found"),
        count_if("is_valid").alias("copied"),
        total("length", where=col("is_valid")).alias("copied_bytes"),
    )


def compute_folder_totals(files_df: DataFrame) -> DataFrame:
    """Compute recursive totals of files, PDFs and PDF bytes for every folder.

    Files are pre-aggregated by folder, so only folder rows are exploded to their ancestors.
    """
    prefix = strip_file_scheme(directory_prefix(col("path")))
    is_pdf_file = is_pdf(col("path"))
    direct_totals_df = files_df.groupBy(prefix.alias("prefix")).agg(
        count("*").alias("files"),
        count_if(is_pdf_file).alias("pdf_files"),
        total("length", where=is_pdf_file).alias("pdf_bytes"),
    )
    folder_depth = count_occurrences(col("prefix"), "/").cast("int") - 1
    return (
        direct_totals_df.withColumn("own_depth", folder_depth)
        .withColumn("depth", explode(sequence(lit(0), "own_depth")))
        .withColumn("folder", expr("substring_index(prefix, '/', depth + 1)"))
        .filter(col("folder") != "")
        .groupBy("folder", "depth")
        .agg(
            total("files", where=col("depth") == col("own_depth")).alias(
                "direct_files"
            ),
            total("files").alias("total_files"),
            total("pdf_files").alias("pdf_files"),
            total("pdf_bytes").alias("pdf_bytes"),
        )
    )


def find_frequent_names(files_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all file names with a frequency of at least ``min_share``, and none below half of it.

    Uses a single-pass frequent-items sketch to avoid shuffling names. The sketch is sized for an
    error below ``min_share / 5``, and the threshold is midway between the two guaranteed bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    sketch = call_function(
        "approx_top_k", file_name(col("path")), lit(top_k), lit(max_items_tracked)
    )
    return (
        coalesce_scan_partitions(files_df)
        .agg(sketch.alias("top"), count("*").alias("candidates"))
        .select(inline("top").alias("file_name", "estimated_files"), "candidates")
        .filter(col("estimated_files") >= col("candidates") * 0.75 * min_share)
    )


def summarize_page_buckets(
    files_df: DataFrame,
    bounds: PageBounds = PageBounds(),
    stricter_min_pages: int = 6,
    decoder: Decoder = PLAIN_DECODER,
) -> DataFrame:
    """Count files, pages and characters per page-count bucket.

    The buckets show what ``bounds`` keeps and drops, and what a stricter minimum would also drop.
    """
    bucket_starts = sorted(
        {0, 1, bounds.min_pages, stricter_min_pages, bounds.max_pages + 1}
    )
    pages = col("page_count")

    def build_bucket_row(low: int, high: int | None) -> dict[str, object]:
        in_bucket = pages >= low if high is None else (pages >= low) & (pages <= high)
        return {
            "band": (
                f"{low}+"
                if high is None
                else str(low) if low == high else f"{low}-{high}"
            ),
            "kept": bounds.min_pages <= low <= bounds.max_pages,
            "files": count_if(in_bucket),
            "pages": total(pages, where=in_bucket),
            "text_chars": total("chars", where=in_bucket),
        }

    text_length = when(col("error").isNull(), char_count(col("ocr_text")))
    sizes_df = extract_text(files_df, decoder).select(
        "page_count", text_length.alias("chars")
    )
    bucket_ends = [start - 1 for start in bucket_starts[1:]] + [None]
    return aggregate_to_rows(
        sizes_df, map(build_bucket_row, bucket_starts, bucket_ends)
    )
