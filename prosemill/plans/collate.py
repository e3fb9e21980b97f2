"""Collect the valid PDFs from a scraped directory tree into one flat folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from prosemill.functions.paths import file_name, canonical_file_name
from prosemill.functions.pdf import PLAIN_DECODER, Decoder
from prosemill.operators.documents import filter_pdf_files, validate
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.naming import assign_unique_names
from prosemill.operators.ordering import paginate
from prosemill.plans.copy_log import CopyLog
from prosemill.plans.results import JobResult, finalize_job
from prosemill.session import limit_arrow_batch_size
from prosemill.sources.csv_files import write_csv
from prosemill.sources.file_sink import stage_files
from prosemill.sources.folder_scan import list_paths, open_files
from prosemill.sources.storage import METADATA_FOLDER, join_path, exists
from prosemill.sources.stored_table import StoredTable

_VALIDATION_SCHEMA = "path string, status string, is_valid boolean"
_STAGED_SCHEMA = f"{_VALIDATION_SCHEMA}, modified_at timestamp, byte_count bigint, content_sha256 string"


def check_and_stage(
    candidates_df: DataFrame, folder: str, decoder: Decoder
) -> DataFrame:
    """Validate files and stage the valid ones in a single pass, so that each is read only once."""
    validated_df = validate(candidates_df, decoder)
    valid_content = when(col("is_valid"), col("content"))
    return stage_files(validated_df.withColumn("content", valid_content), folder)


class CollatedFolder:
    """A flat destination folder with metadata tables tracking validation, naming and copying.

    Destination names are persisted before any file is written under them. An interrupted run
    therefore resumes with the same names and never copies a file under a second name.

    ``catalog`` lists additional file paths to treat as present in the folder, for collections that
    are partly stored as a table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: DataFrame | None = None
    ):
        def open_metadata_table(name: str, schema: str) -> StoredTable:
            table_path = join_path(folder, METADATA_FOLDER, name)
            return StoredTable(spark, table_path, schema, narrow=True, compact=True)

        self.spark = spark
        self.folder = folder
        self.catalog = catalog
        self.checks = open_metadata_table("checks", _STAGED_SCHEMA)
        self.names = open_metadata_table("names", "path string, dest_name string")
        self.log = CopyLog(spark, folder, "dest_name string, modified_at timestamp")

    def present_files(self) -> list[DataFrame]:
        """Return listings of the files currently in the folder and its catalog."""
        listings = [] if self.catalog is None else [self.catalog]
        if exists(self.spark, self.folder):
            listings.append(list_paths(self.spark, self.folder))
        return [listing_df.select("path") for listing_df in listings]

    def add(
        self,
        candidates_df: DataFrame,
        existing_listings: list[DataFrame],
        decoder: Decoder,
    ) -> tuple[DataFrame, DataFrame]:
        """Validate, name and copy the candidates that have not been copied yet.

        Returns the copy records of all valid candidates and the ``status`` of the rejected ones.
        """
        new_files_df, previous_copies_df = self.log.divide(candidates_df)
        with limit_arrow_batch_size(new_files_df.sparkSession):
            validated_df = self.checks.commit(
                check_and_stage(new_files_df, self.folder, decoder)
            )
        valid_df = validated_df.filter("is_valid")
        named_df = valid_df.join(self._name(valid_df, existing_listings), "path")
        new_copies_df = self.log.place(named_df, col("dest_name"))
        rejected_df = validated_df.filter(~col("is_valid")).select("path", "status")
        return new_copies_df.unionByName(previous_copies_df), rejected_df

    def _name(
        self, valid_df: DataFrame, existing_listings: list[DataFrame]
    ) -> DataFrame:
        """Return each file's persisted ``dest_name``, assigning one where needed.

        Previously assigned names are shuffled only if they could collide with a new one.
        """
        stored_names_df = self.names.read()
        used_names_df = reduce(
            DataFrame.union,
            existing_listings,
            stored_names_df.select(col("dest_name").alias("path")),
        )
        if not self.names.commits():
            return self.names.commit(assign_unique_names(valid_df, used_names_df))
        canonical_name = canonical_file_name(file_name(col("path")))
        batch_keys_df = broadcast_if_small(
            valid_df.withColumn("family", canonical_name), ["path", "family"]
        )
        already_named_df = stored_names_df.join(batch_keys_df, "path", "left_semi")
        conflicts_df = used_names_df.withColumn("family", canonical_name).join(
            batch_keys_df.drop("path"), "family", "left_semi"
        )
        unnamed_df = valid_df.join(already_named_df, "path", "left_anti")
        return self.names.commit(assign_unique_names(unnamed_df, conflicts_df)).union(
            already_named_df
        )

    def listing(self) -> DataFrame:
        """Return the copied files as a source for later jobs, avoiding a huge directory listing."""
        copied_df = self.log.copied().filter(~col("set_aside"))
        return copied_df.selectExpr(
            "stored_path AS path", "modified_at", "byte_count AS length"
        )

    def rejected(self) -> DataFrame:
        """Return the ``path`` and ``status`` of every checked file that never passed validation."""
        never_valid_df = self.names.unseen(
            self.checks.read().filter(~col("is_valid")), "path"
        )
        return never_valid_df.select("path", "status").distinct()


def collate_pdfs(
    spark: SparkSession,
    source: str | DataFrame,
    destination: str,
    max_files: int | None = None,
    catalog: DataFrame | None = None,
    decoder: Decoder = PLAIN_DECODER,
) -> JobResult:
    """Copy the valid PDFs from a directory tree or table into ``destination`` without overwriting.

    ``max_files`` limits a trial run to the first candidates by path, valid or not; ``None`` and 0
    mean no limit. The result shows whether each ``source_path`` was ``copied`` and under which
    name. If storage rejects a valid file's name, the file is marked ``set_aside`` and written to
    its ``stored_path`` instead.
    """
    candidates_df = filter_pdf_files(open_files(spark, source, recursive=True))
    if max_files:
        candidates_df = paginate(candidates_df, "path", ["path"], max_files).drop(
            "position"
        )
    folder = CollatedFolder(spark, destination, catalog)
    copies_df, rejected_df = folder.add(candidates_df, folder.present_files(), decoder)
    result_df = (
        copies_df.withColumn("status", lit("valid"))
        .unionByName(rejected_df, allowMissingColumns=True)
        .withColumn("copied", (col("status") == "valid") & ~col("set_aside"))
        .withColumn("dest_name", when(col("copied"), col("dest_name")))
        .withColumnRenamed("path", "source_path")
    )
    counts_df = result_df.agg(
        count("*").alias("found"),
        count_if("copied").alias("copied"),
        count_if("set_aside").alias("set_aside"),
    )
    return finalize_job("collate", destination, result_df, **counts_df.first().asDict())


def validate_pdfs(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    decoder: Decoder = PLAIN_DECODER,
) -> JobResult:
    """Validate PDFs recursively without copying them, and list the failures in ``rejected.csv``."""
    candidates_df = filter_pdf_files(open_files(spark, source, recursive=True))
    validation_table = StoredTable(
        spark, join_path(output, "checks"), _VALIDATION_SCHEMA, narrow=True
    )
    validated_df = validation_table.commit(validate(candidates_df, decoder))
    rejected_df = validated_df.filter(~col("is_valid")).drop("is_valid")
    rejected_count = write_csv(rejected_df, join_path(output, "rejected.csv"))
    return finalize_job(
        "validate",
        output,
        validated_df,
        found=validated_df.count(),
        rejected=rejected_count,
    )
