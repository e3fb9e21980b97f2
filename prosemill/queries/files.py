"""Queries on scraped and collated files: naming, validation, extraction, collation and subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from prosemill.functions.paths import file_name, is_pdf
from prosemill.operators import documents, naming, repeats, subsets
from prosemill.plans import collate, split
from prosemill.reports import files as reports
from prosemill.sources.scratch import new_scratch_path
from prosemill.sources.tables import read_documents, read_table

TRIAL_MAX_FILES = 100


def _list_scraped_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.filter_pdf_files(
        read_table(spark, data_dir, "scraped_files")
    ).select("path")


def _collate(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    return collate.collate_pdfs(
        spark,
        read_documents(spark, data_dir, "scraped_files"),
        new_scratch_path(spark, "collated"),
        max_files,
        catalog=read_table(spark, data_dir, "collated_files"),
    ).rows


def collate_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy valid scraped PDFs into a flat folder, avoiding name collisions with collated files."""
    copied_df = _collate(spark, data_dir, max_files=None).filter("copied")
    return copied_df.select("source_path", "dest_name", "modified_at", "content_sha256")


def collate_pdfs_capped(
    spark: SparkSession, data_dir: str, max_files: int | None = TRIAL_MAX_FILES
) -> DataFrame:
    """Collate the first ``max_files`` PDFs in path order; rejected files count toward the limit."""
    return _collate(spark, data_dir, max_files).select(
        "source_path", "copied", "dest_name"
    )


def validate_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each scraped PDF contains text, and write the rejection reasons."""
    scraped_df = read_documents(spark, data_dir, "scraped_files")
    return collate.validate_pdfs(
        spark, scraped_df, new_scratch_path(spark, "validated")
    ).rows


def split_into_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the collated PDFs into numbered folders of up to 10,000 files."""
    collated_df = read_documents(spark, data_dir, "collated_files")
    return split.split_into_subsets(
        spark, collated_df, new_scratch_path(spark, "subsets")
    ).rows.select(
        "path",
        file_name(col("path")).alias("file_name"),
        "content_sha256",
        "position",
        "subset_id",
        subsets.subset_name(col("subset_id")).alias("subset_name"),
    )


def copy_trial_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy 25 random collated PDFs into a trial folder."""
    collated_df = read_table(spark, data_dir, "collated_files")
    return split.copy_trial_sample(
        spark, collated_df, new_scratch_path(spark, "trial")
    ).rows.select(
        col("path").alias("source_path"),
        file_name(col("path")).alias("dest_name"),
        "content_sha256",
    )


def extract_pdf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each page of every readable scraped file, regardless of extension."""
    return documents.extract_pages(read_documents(spark, data_dir, "scraped_files"))


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collated file's page count, text layer and any extraction error."""
    extracted_df = documents.extract_text(
        read_documents(spark, data_dir, "collated_files")
    )
    return extracted_df.select("path", "page_count", "ocr_text", "error")


def unique_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name each scraped PDF, valid or not, would get in the collated folder."""
    existing_df = read_table(spark, data_dir, "collated_files")
    named_df = naming.assign_unique_names(
        _list_scraped_pdfs(spark, data_dir), existing_df
    )
    return named_df.withColumnRenamed("path", "source_path")


def trace_renamed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each collated file to the root of its rename lineage and compare their contents."""
    return naming.trace_rename_lineage(read_table(spark, data_dir, "collated_files"))


def dedupe_before_ocr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the collated PDFs by content and count the OCR pages saved."""
    collated_df = read_documents(spark, data_dir, "collated_files")
    return repeats.deduplicate_by_content(documents.filter_pdf_files(collated_df))


def split_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped path's name, stem and extension, and which PDF filters it matches."""
    name_parts_df = naming.with_name_parts(
        read_table(spark, data_dir, "scraped_files").select("path")
    )
    path = col("path")
    return name_parts_df.withColumns(
        {"pdf_any_case": is_pdf(path), "pdf_lower_case": is_pdf(path, any_case=False)}
    )


def assign_subsets_in_order(
    spark: SparkSession, data_dir: str, size: int = TRIAL_MAX_FILES
) -> DataFrame:
    """Assign the scraped PDFs to small trial subsets, as consecutive ranges of sorted paths."""
    assigned_df = subsets.assign_subsets(_list_scraped_pdfs(spark, data_dir), size)
    return subsets.with_subset_file_count(assigned_df, size)


def subset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the subsets the collated PDFs would be split into, without copying any files."""
    pdf_files_df = documents.filter_pdf_files(
        read_table(spark, data_dir, "collated_files")
    )
    return subsets.summarize_subsets(
        subsets.assign_subsets(pdf_files_df.select("path", "length"))
    )


def collate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the PDFs found and the PDFs that collation would copy, per scraped site."""
    return reports.summarize_collation_by_site(
        read_documents(spark, data_dir, "scraped_files")
    )


def folder_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file, PDF and byte totals for each scraped folder."""
    return reports.compute_folder_totals(read_table(spark, data_dir, "scraped_files"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to estimate which scraped PDF names will collide most often."""
    return reports.find_frequent_names(_list_scraped_pdfs(spark, data_dir))


def page_gate_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the page-count filter keeps and drops, and the cost of a six-page minimum."""
    collated_df = read_documents(spark, data_dir, "collated_files")
    return reports.summarize_page_buckets(
        documents.filter_pdf_files(collated_df, any_case=False)
    )
