"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from prosemill.functions.pdf import PLAIN_DECODER
from prosemill.operators import documents
from prosemill.operators.joins import broadcast_if_small
from prosemill.operators.screening import Screening
from prosemill.plans.collate import check_and_stage
from prosemill.queries import cleaning, conversion, files, language, manifests
from prosemill.queries.recorded import build_replay_screening
from prosemill.reports.inspection import look_up_paths
from prosemill.services.judges import HostedModel
from prosemill.services.ocr import HostedOcr
from prosemill.sources import tables
from tests.fake_services import FAST_CALL_LIMITS, FakeModel, FakeOcr
from tests.support import make_file_df, make_pdf, collect_rows


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    """Disable scan repartitioning to mimic a large table, which has enough splits for all cores."""
    monkeypatch.setattr(tables, "use_all_cores", lambda scan: scan)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def moves(plan_of, monkeypatch):
    """Count a column's shuffles and broadcasts across a DataFrame and all Parquet writes so far."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def count_exchanges(column, df):
        plans = "".join(map(plan_of, [*written_dfs, df]))
        return len(re.findall(rf"Exchange\nInput .*\b{column}#", plans))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return count_exchanges


def name_of(value):
    return getattr(value, "__name__", None)


@pytest.mark.parametrize(
    ("query", "costly_step"),
    [
        (cleaning.clean_markdown, "Keywords:(?:"),
        (cleaning.overcleaned_documents, "Keywords:(?:"),
        (cleaning.clean_mmd, "ABSTRAK"),
        (cleaning.remove_nested_braces, "ABSTRAK"),
        (cleaning.keep_continuous_text, "Keywords:(?:"),
        (cleaning.drop_english_passages, r"\p{L}+"),
        (cleaning.remove_page_furniture, "ISO-8859-1"),
        (files.extract_pdf_pages, "ISO-8859-1"),
        (files.extract_pdf_text, "ISO-8859-1"),
        (language.classify_language_offline, r"\p{L}+"),
        (manifests.check_manifest_csv_files, r"(?:\r?\n|\z)"),
    ],
    ids=name_of,
)
def test_expensive_expression_is_evaluated_once_without_python_udf_or_shuffle(
    spark, sample_dir, plan_of, query, costly_step
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count(costly_step) == 1
    assert not re.search("Exchange|Python|MapInArrow", plan)


def test_filter_on_validity_does_not_decode_twice(spark, sample_dir, plan_of):
    scraped_df = tables.read_table(spark, sample_dir, "scraped_files")
    plan = plan_of(
        documents.validate(scraped_df).filter(col("is_valid") & (col("site") == "a"))
    )
    assert plan.count("ISO-8859-1") == 1 and "EqualTo(site,a)" in plan


def test_staging_does_not_shuffle_file_content(spark, sample_dir, plan_of, output):
    scraped_df = tables.read_table(spark, sample_dir, "scraped_files")
    assert "Exchange" not in plan_of(check_and_stage(scraped_df, output, PLAIN_DECODER))


@pytest.mark.parametrize(
    "query",
    [
        files.folder_tree_totals,
        files.approx_frequent_names,
        manifests.count_distinct_paths,
        manifests.reconcile_manifests,
        manifests.subset_yield,
        conversion.ocr_daily_usage,
    ],
    ids=name_of,
)
def test_report_prunes_content_and_text_columns(spark, sample_dir, plan_of, query):
    read_schemas = " ".join(
        re.findall("ReadSchema: (.*)", plan_of(query(spark, sample_dir)))
    )
    assert read_schemas and not re.search("content|ocr_text|body", read_schemas)


@pytest.mark.parametrize(
    "query",
    [
        files.unique_file_names,
        files.subset_summary,
        manifests.verdict_changes,
        conversion.ocr_job_timings,
        conversion.ocr_peak_concurrency,
    ],
    ids=name_of,
)
def test_order_dependent_query_avoids_single_partition(
    spark, sample_dir, plan_of, query
):
    assert "SinglePartition" not in plan_of(query(spark, sample_dir))


def test_screening_and_lookup_do_not_shuffle_ocr_text(
    spark, sample_dir, tmp_path, moves
):
    collated_df = tables.read_table(spark, sample_dir, "collated_files")
    assert (
        moves("ocr_text", build_replay_screening(spark, sample_dir).apply(collated_df))
        == 0
    )
    assert moves("ocr_text", manifests.lookup_by_path(spark, sample_dir)) == 0
    judge = HostedModel(
        FakeModel(tmp_path / "calls").connect,
        str(tmp_path / "log"),
        limits=FAST_CALL_LIMITS,
    )
    screened_df = Screening(judge).apply(
        make_file_df(spark, {"a.pdf": make_pdf("yes", "", "")})
    )
    assert (moves("ocr_text", screened_df), moves("prompt", screened_df)) == (0, 1)


def test_raw_markdown_is_not_shuffled(spark, sample_dir, moves):
    assert moves("body", cleaning.compare_cleaners(spark, sample_dir)) == 0
    assert (
        moves(
            "md_extraction_result", manifests.build_indonesian_corpus(spark, sample_dir)
        )
        == 0
    )


def test_hosted_ocr_shuffles_file_content_once(spark, tmp_path, moves):
    files_df = make_file_df(
        spark, {"a.pdf": make_pdf("a"), "unwanted.pdf": make_pdf("b")}
    )
    service = HostedOcr(
        FakeOcr(tmp_path / "calls").connect, str(tmp_path / "log"), files_df
    )
    converted_df = service.convert(
        spark.createDataFrame([("a.pdf",), ("gone.pdf",)], ["pdf_path"])
    )
    assert moves("content", converted_df) == 1
    assert collect_rows(converted_df, "outcome") == [("converted",), ("no_job",)]


def test_small_path_lookup_pushes_down_filter(spark, awkward_dir, plan_of):
    manifest_df = tables.read_table(spark, awkward_dir, "filter_manifest")
    lookup_df = look_up_paths(manifest_df, ["/a%20b.pdf", "?"])
    assert "In(pdf_path" in plan_of(lookup_df)
    assert collect_rows(lookup_df, "pdf_path", "found") == [
        ("/a%20b.pdf", True),
        ("?", False),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_path_list_is_broadcast_only_if_small(
    spark, sample_dir, plan_of, limit, is_broadcast
):
    scraped_df = tables.read_table(spark, sample_dir, "scraped_files")
    joined_df = scraped_df.join(
        broadcast_if_small(scraped_df, "path", limit), "path", "left_semi"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == scraped_df.count()
