"""Queries for the Markdown and MMD cleaners: column transforms, file jobs and impact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.functions import markup, prose
from prosemill.functions.text import normalize_newlines, count_occurrences
from prosemill.operators.documents import extract_page_texts
from prosemill.operators.ocr_jobs import download_succeeded
from prosemill.plans import text_files
from prosemill.reports import cleaning as reports
from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.tables import read_documents


def _read_markdown_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "markdown_files").filter(
        download_succeeded()
    )


def _read_mmd_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir, "mmd_files").filter(col("body").isNotNull())


def _read_written_files(receipts: DataFrame) -> DataFrame:
    return text_files.with_written_text(receipts).select(
        "pdf_id", "output_name", "clean_text", col("byte_count").alias("output_bytes")
    )


def clean_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each downloaded Markdown body, including error pages, into a single line of text."""
    downloads = read_documents(spark, data_dir, "markdown_files")
    return downloads.select(
        "pdf_id", markup.clean_markdown(col("body")).alias("clean_text")
    )


def clean_mmd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each MMD (LaTeX-flavoured Markdown) body into a single line of text."""
    downloads = read_documents(spark, data_dir, "mmd_files")
    return downloads.select("pdf_id", markup.clean_mmd(col("body")).alias("clean_text"))


def drop_english_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English paragraphs from each converted document and count those removed."""
    filtered_df = _read_markdown_downloads(spark, data_dir).withColumn(
        "result", prose.drop_english(col("body"))
    )
    return filtered_df.select("pdf_id", "result.*")


def keep_continuous_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's sentences, dropping headings, page numbers, formulas and symbols."""
    text = prose.continuous_text(col("body")).alias("continuous_text")
    return _read_markdown_downloads(spark, data_dir).select("pdf_id", text)


def remove_page_furniture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid PDF's text layer as one line, without page numbers or running headers."""
    files = extract_page_texts(read_documents(spark, data_dir, "collated_files"))
    cleaned_df = files.withColumn(
        "result", prose.remove_headers_and_footers(col("page_texts"))
    )
    return cleaned_df.select("path", "result.*")


def save_markdown_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each successful download as a Markdown file and return the write receipts."""
    downloads = read_documents(spark, data_dir, "markdown_files")
    result = text_files.save_markdown_files(
        downloads, new_scratch_path(spark, "markdown")
    )
    return result.rows.select("pdf_id", "output_name", "byte_count", "content_sha256")


def clean_markdown_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one text file per Markdown document and read the files back."""
    folder = new_scratch_path(spark, "markdown-texts")
    result = text_files.clean_markdown_files(
        spark, _read_markdown_downloads(spark, data_dir), folder
    )
    return _read_written_files(result.rows)


def clean_mmd_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one text file per MMD document and read the files back."""
    folder = new_scratch_path(spark, "mmd-texts")
    return _read_written_files(
        text_files.clean_mmd_files(
            spark, _read_mmd_downloads(spark, data_dir), folder
        ).rows
    )


def remove_braces_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned MMD text files, then strip their innermost brace groups in place."""
    folder = new_scratch_path(spark, "mmd-texts")
    receipts = text_files.clean_mmd_files(
        spark, _read_mmd_downloads(spark, data_dir), folder
    ).rows
    stripped_df = text_files.remove_braces_in_place(spark, folder, receipts).rows
    return stripped_df.select("pdf_id", "final_text", "groups_removed")


def remove_nested_braces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove brace groups of any depth from cleaned MMD text and count the unmatched braces."""
    cleaned_text = markup.clean_file(col("body"), markup.MMD_RULES)
    text = col("result.text")
    return (
        _read_mmd_downloads(spark, data_dir)
        .withColumn("result", markup.remove_nested_braces(cleaned_text))
        .select(
            "pdf_id",
            text.alias("final_text"),
            "result.passes",
            (count_occurrences(text, "{") + count_occurrences(text, "}")).alias(
                "braces_left"
            ),
        )
    )


def markdown_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each Markdown rule removes across the corpus."""
    return reports.compute_rule_impact(
        _read_markdown_downloads(spark, data_dir), markup.MARKDOWN_RULES
    ).drop("rule")


def mmd_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each MMD rule and the brace pass remove across the corpus."""
    files = _read_mmd_downloads(spark, data_dir).withColumn(
        "body", normalize_newlines(col("body"))
    )
    return reports.compute_rule_impact(files, markup.MMD_AND_BRACE_RULES).drop("rule")


def overcleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Markdown documents that lose most of their text, and the rule that removes the most."""
    return reports.find_overcleaned_documents(
        _read_markdown_downloads(spark, data_dir), markup.MARKDOWN_RULES
    )


def leftover_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the residual markup that each cleaner would leave in the training data."""
    markdown_counts = reports.count_residual_markup(
        _read_markdown_downloads(spark, data_dir), markup.MARKDOWN_RULES, "markdown"
    )
    mmd_counts = reports.count_residual_markup(
        _read_mmd_downloads(spark, data_dir), markup.MMD_AND_BRACE_RULES, "mmd"
    )
    return markdown_counts.union(mmd_counts)


def compare_cleaners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cleaners' output on documents available in both dialects, to choose a format."""
    return reports.compare_dialects(
        _read_markdown_downloads(spark, data_dir), _read_mmd_downloads(spark, data_dir)
    )
