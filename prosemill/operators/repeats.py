"""Deduplicate files by content, so that identical files incur processing costs only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators.documents import count_pages


def deduplicate_by_content(
    files_df: DataFrame, decoder: Decoder = PLAIN_DECODER
) -> DataFrame:
    """Return one row per content hash, with its first ``pdf_path``, ``files`` and ``pages_saved``.

    ``files`` counts the copies, and ``pages_saved`` counts the pages in all but one of them. Hashes
    are shuffled instead of content, after partial aggregation. Files whose bytes could not be read
    are excluded. Written as CSV, the result can be used as a work list for the filter job.
    """
    page_counts_df = count_pages(files_df, decoder).filter(col("content").isNotNull())
    hashes_df = page_counts_df.select(
        "path", "page_count", sha2("content", 256).alias("content_sha256")
    )
    return hashes_df.groupBy("content_sha256").agg(
        F.min("path").alias("pdf_path"),
        count("*").alias("files"),
        F.max("page_count").alias("page_count"),
        (F.sum("page_count") - F.max("page_count")).alias("pages_saved"),
    )
