"""Ad hoc inspection of a single manifest: counts, profiles, lookups, previews and error triage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from prosemill.functions.paths import rebase_path
from prosemill.functions.text import char_count
from prosemill.operators.execution import coalesce_scan_partitions
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.manifests import has_path
from prosemill.operators.ordering import paginate
from prosemill.reports.totals import aggregate_to_rows
from prosemill.sources.scratch import checkpoint

PREVIEW_CHARS = 6_000

# Corpus root directory, and the known error message from older conversion runs.
CORPUS_ROOT = "/srv/corpus"
KNOWN_ERROR_MESSAGE = f"Error: Failed to process PDF {CORPUS_ROOT}"

_CLEAN_TEXT_COLUMN = "extracted_meaningful_text"

# 2^14 buckets give a standard error under 1%.
_HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def count_verdicts(manifest: DataFrame) -> DataFrame:
    """Count rows per non-null verdict, ranked in ``place`` by descending count; true wins ties."""
    labeled_df = manifest.filter(col("is_relevant").isNotNull())
    counts_df = labeled_df.groupBy("is_relevant").agg(count("*").alias("row_count"))
    ranking = sort_array(collect_list(struct("row_count", "is_relevant")), asc=False)
    return (
        counts_df.agg(ranking.alias("ranking"))
        .select(posexplode("ranking").alias("index", "verdict"))
        .select(
            "verdict.is_relevant",
            "verdict.row_count",
            (col("index") + 1).alias("place"),
        )
    )


def distinct_path_count(manifest: DataFrame) -> DataFrame:
    """Count rows and distinct paths, treating null as one distinct path."""
    path_counts_df = manifest.groupBy("pdf_path").count()
    return path_counts_df.agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("*").alias("distinct_paths"),
    )


def estimate_distinct_paths(manifest: DataFrame) -> DataFrame:
    """Count rows and estimate distinct paths per subset, and overall by merging HLL sketches."""
    # HLL sketches ignore null and empty strings, so hash the paths first to count those too.
    per_subset_df = manifest.groupBy("subset_id").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("pdf_path"), _HLL_PRECISION).alias("sketch"),
    )
    overall_df = per_subset_df.agg(
        lit("all").alias("scope"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    scope = col("subset_id").cast("string").alias("scope")
    sketches_df = per_subset_df.select(scope, "row_count", "sketch").union(overall_df)
    estimate = least(hll_sketch_estimate("sketch"), "row_count")
    return sketches_df.select("scope", "row_count", estimate.alias("distinct_paths"))


def estimate_size_quantiles(
    manifest: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of page count and text length per verdict."""
    sizes_df = (
        coalesce_scan_partitions(manifest)
        .select(
            coalesce(col("is_relevant").cast("string"), lit("none")).alias("verdict"),
            col("page_count").cast("bigint").alias("page_count"),
            char_count(col("ocr_text")).alias("text_chars"),
        )
        .unpivot("verdict", None, "measure", "value")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        sizes_df.filter(col("value").isNotNull())
        .groupBy("verdict", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return quantiles_df.select(
        "*", explode(by_percentile).alias("percentile", "estimate")
    ).select("verdict", "measure", "percentile", "value_count", "estimate")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's data type and non-null count, computed in a single pass."""
    row_specs = (
        {
            "table_name": table_name,
            "column_name": name,
            "data_type": data_type,
            "row_count": count("*"),
            "non_null_count": count(name),
        }
        for name, data_type in df.dtypes
    )
    return aggregate_to_rows(df, row_specs)


def look_up_paths(
    manifest: DataFrame, lookup_paths: DataFrame | Sequence[str]
) -> DataFrame:
    """Return a ``found`` flag and the first row's ID and text for each requested ``pdf_path``.

    Rows are selected using only paths and IDs, then text is fetched for the matches. A plain list
    of paths is also pushed down as a scan filter.
    """
    if not isinstance(lookup_paths, DataFrame):
        manifest = manifest.filter(col("pdf_path").isin(list(lookup_paths)))
        lookup_paths = manifest.sparkSession.createDataFrame(
            zip(lookup_paths), "pdf_path string"
        )
    first_ids_df = manifest.groupBy("pdf_path").agg(F.min("row_id").alias("row_id"))
    paths_df = lookup_paths.filter(has_path()).select("pdf_path").distinct()
    lookup_df = checkpoint(paths_df.join(first_ids_df, "pdf_path", "left"))
    is_found = col("row_id").isNotNull()
    matched_df = manifest.join(
        broadcast_if_small(lookup_df.filter(is_found), "row_id"), "row_id"
    )
    result_df = matched_df.unionByName(
        lookup_df.filter(~is_found), allowMissingColumns=True
    )
    return result_df.select("pdf_path", is_found.alias("found"), "row_id", "ocr_text")


def get_first_text_per_file(
    records_df: DataFrame, path: str, text_col: str
) -> DataFrame:
    """Return a ``found`` flag and the first valid record's text for ``path`` per source file."""
    match_position = when(col("pdf_path") == path, col("record_number"))
    return records_df.groupBy("source_file").agg(
        F.min(match_position).isNotNull().alias("found"),
        F.min(match_position).alias("record_number"),
        min_by(when(match_position.isNotNull(), col(text_col)), match_position).alias(
            text_col
        ),
    )


def summarize_records_by_file(records_df: DataFrame, text_col: str) -> DataFrame:
    """Count non-null values, verdicts, distinct paths and error rows per source file.

    Malformed records count only toward ``bad_records``. A text manifest has no verdicts, so its
    rows count as undecided.
    """
    kind = col("kind")
    has_verdicts = "is_relevant" in records_df.columns
    verdict = col("is_relevant") if has_verdicts else lit(None).cast("boolean")
    count_conditions = {
        "row_count": kind == "good",
        "bad_records": ~kind.isin("good", "header"),
        "with_path": has_path(),
        "with_page_count": col("page_count").isNotNull(),
        "with_text": col(text_col).isNotNull(),
        "relevant": verdict,
        "rejected": ~verdict,
        "undecided": (kind == "good") & verdict.isNull(),
        "error_rows": col(text_col).contains("Error"),
    }
    path_counts_df = records_df.groupBy(
        col("source_file").alias("path"), "pdf_path"
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    *sums, error_count = (F.sum(name).alias(name) for name in count_conditions)
    distinct_paths = count_if(col("row_count") > 0).alias("distinct_paths")
    return path_counts_df.groupBy("path").agg(*sums, distinct_paths, error_count)


def preview(
    manifest: DataFrame, offset: int = 0, limit: int = 5, max_chars: int = PREVIEW_CHARS
) -> DataFrame:
    """Return ``limit`` filter manifest rows from ``offset`` in load order, with truncated text."""
    return paginate(manifest, "row_id", ["row_id"], limit, offset).select(
        "position",
        "row_id",
        "pdf_path",
        "page_count",
        "is_relevant",
        substring("ocr_text", 1, max_chars).alias("text_preview"),
    )


def rebase_paths(manifest: DataFrame, target_dir: str) -> DataFrame:
    """Return each distinct path, its first row ID and the path rebased onto ``target_dir``."""
    grouped = manifest.filter(has_path()).groupBy("pdf_path")
    return grouped.agg(
        F.min("row_id").alias("first_row_id"),
        rebase_path(col("pdf_path"), target_dir).alias("rebased_path"),
    )


def error_rows(manifest: DataFrame, text_col: str = _CLEAN_TEXT_COLUMN) -> DataFrame:
    """Return rows whose text contains ``Error``, a deliberately broad match for manual review."""
    return manifest.filter(col(text_col).contains("Error"))


def triage_errors(
    manifest: DataFrame,
    known_message: str,
    expected_root: str,
    text_col: str = _CLEAN_TEXT_COLUMN,
) -> DataFrame:
    """Label :func:`error_rows` results as ``known``, ``unexpected_path`` or ``unknown``."""
    category = (
        when(col(text_col).contains(known_message), "known")
        .when(col("pdf_path").contains(expected_root), "unknown")
        .otherwise("unexpected_path")
    )
    return error_rows(manifest, text_col).withColumn("category", category)
