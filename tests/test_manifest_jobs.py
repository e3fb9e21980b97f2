"""Tests for the manifest jobs and both end-to-end jobs, including interruptions and reruns."""

import os
from dataclasses import dataclass, field, replace

import pytest
from pyspark.sql.functions import col

from prosemill.functions.language import StopWordRule
from prosemill.functions.markup import markdown_rules
from prosemill.functions.pdf import python_decoder
from prosemill.operators.documents import PageBounds
from prosemill.operators.screening import Screening
from prosemill.plans import conversion, end_to_end, exports, filtering, manifest_store
from prosemill.queries import manifests_sql
from prosemill.queries.recorded import build_replay_ocr
from prosemill.schemas import (
    FILTER_MANIFEST_CSV_SCHEMA,
    TABLE_SCHEMAS,
    TRAINING_CSV_SCHEMA,
    column_names,
)
from prosemill.services.judges import StopWordJudge
from prosemill.services.ocr import Converter, HostedOcr
from prosemill.sources.csv_files import read_csv
from prosemill.sources.stored_table import StoredTable
from prosemill.sources.tables import read_table
from tests.fake_services import FAST_CALL_LIMITS, FakeOcr
from tests.support import (
    ENGLISH_TEXT,
    INDONESIAN_TEXT,
    Stopped,
    assert_same_table,
    make_timestamp,
    make_file_df,
    make_df,
    make_pdf,
    make_tree,
    read_tree,
    collect_rows,
    run_sql,
    stop_at,
)


@dataclass
class SpyConverter:
    converter: Converter
    asked: list = field(default_factory=list)

    def convert(self, documents_df):
        self.asked.append(set(collect_rows(documents_df, "pdf_path")))
        return self.converter.convert(documents_df)


def read_quarantine_rows(spark, output, table):
    return collect_rows(
        StoredTable(spark, f"{output}/quarantine", TABLE_SCHEMAS[table]).read()
    )


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, output):
    manifest_df = read_table(spark, awkward_dir, "filter_manifest")
    for subset_id in (3, 1, 2, 3):
        incoming_df = manifest_df.filter(col("subset_id") == subset_id)
        result = manifest_store.merge_filter_manifests(spark, incoming_df, output)
    assert result.report == {"upserted": 0, "quarantined": 0}
    expected = run_sql(manifests_sql.CURRENT_FILTER_MANIFEST, awkward_dir)
    assert_same_table(result.rows.select(expected.column_names).toArrow(), expected)
    null_path_df = manifest_df.filter("pdf_path IS NULL")
    assert read_quarantine_rows(spark, output, "filter_manifest") == collect_rows(
        null_path_df
    )


def test_single_row_upsert_writes_only_that_row(spark, sample_dir, output):
    manifest_df = read_table(spark, sample_dir, "filter_manifest")
    before_df = manifest_store.merge_filter_manifests(spark, manifest_df, output).rows
    row = (-1, 1, make_timestamp(days=999), before_df.first().pdf_path, 3, None, "x")
    update_df = make_df(spark, [row], "filter_manifest")
    after_df = manifest_store.merge_filter_manifests(spark, update_df, output).rows
    assert after_df.count() == before_df.count() and collect_rows(
        after_df.exceptAll(before_df)
    ) == collect_rows(update_df)
    assert (
        spark.read.parquet(f"{output}/filter_manifest").count() == before_df.count() + 1
    )


def test_resume_skips_converted_documents_and_is_idempotent(spark, awkward_dir, output):
    stored_df = read_table(spark, awkward_dir, "text_manifest")
    filter_manifest_df = read_table(spark, awkward_dir, "filter_manifest")
    converter = SpyConverter(build_replay_ocr(spark, awkward_dir))
    first_df, second_df = (
        conversion.resume_text_manifest(
            spark, stored_df, filter_manifest_df, output, converter
        ).rows
        for _ in range(2)
    )
    text_columns = ("pdf_path", "md_extraction_result", "extracted_meaningful_text")
    assert collect_rows(first_df, *text_columns) == collect_rows(
        second_df, *text_columns
    )
    for df, requested_paths in zip((first_df, second_df), converter.asked, strict=True):
        assert requested_paths == set(
            collect_rows(df.filter("action IN ('added', 'retried')"), "pdf_path")
        )
        assert df.select("row_id").distinct().count() == df.count()
    assert converter.asked[1] < converter.asked[0]
    latest_df = conversion.text_manifest_table(spark, output).latest()
    assert collect_rows(latest_df, *text_columns) == collect_rows(
        second_df, *text_columns
    )
    written_count = spark.read.parquet(f"{output}/text_manifest").count()
    assert written_count == first_df.count() + len(converter.asked[1])
    assert read_quarantine_rows(spark, output, "text_manifest") == collect_rows(
        stored_df.filter("pdf_path IS NULL")
    )


def test_reclean_updates_only_text_column_and_is_idempotent(spark, awkward_dir, output):
    stored_df = read_table(spark, awkward_dir, "text_manifest")
    assert (
        conversion.reclean_text_manifest(spark, stored_df, output).report["changed"] > 0
    )
    rerun = conversion.reclean_text_manifest(spark, stored_df, output)
    assert rerun.report["changed"] == 0
    other_columns = stored_df.columns[:-1]
    assert collect_rows(rerun.rows, *other_columns) == collect_rows(
        stored_df, *other_columns
    )
    assert (
        conversion.reclean_text_manifest(spark, rerun.rows, output).report["changed"]
        == 0
    )


def test_stored_text_manifest_rejects_different_input_manifest(
    spark, empty_dir, output
):
    first_df, other_df = (
        make_df(spark, [(1, 1, make_timestamp(), "a", 3, md, "")], "text_manifest")
        for md in "xy"
    )
    conversion.reclean_text_manifest(spark, first_df, output)
    with pytest.raises(ValueError, match="another text manifest"):
        conversion.reclean_text_manifest(spark, other_df, output)
    filter_manifest_df = make_df(spark, [], "filter_manifest")
    ocr = build_replay_ocr(spark, empty_dir)
    with pytest.raises(ValueError, match="another text manifest"):
        conversion.resume_text_manifest(
            spark, other_df, filter_manifest_df, output, ocr
        )


def test_work_list_restricts_the_next_filter_run(spark, awkward_dir, output):
    files_df = read_table(spark, awkward_dir, "collated_files")
    replies_df = read_table(spark, awkward_dir, "model_replies")
    unresolved = filtering.list_unsettled_files(spark, files_df, replies_df, output)
    rerun = filtering.build_filter_manifest(
        spark,
        files_df,
        output,
        Screening(StopWordJudge()),
        work_list=f"{output}/work_list.csv",
    )
    assert (
        collect_rows(rerun.rows, "pdf_path")
        == collect_rows(unresolved.rows, "pdf_path")
        != []
    )


def test_sampled_rows_can_be_converted_and_exported(spark, sample_dir, output):
    manifest_df = read_table(spark, sample_dir, "filter_manifest")
    sampled = exports.sample_relevant_for_ocr(spark, manifest_df, output)
    assert sampled.report == {"written": 5}
    converter = build_replay_ocr(spark, sample_dir)
    conversion.build_text_manifest(
        spark, f"{output}/filter_manifest.csv", output, converter
    )
    exported = exports.export_training_text(
        spark, f"{output}/text_manifest.csv", output
    )
    assert exported.rows.columns == column_names(TRAINING_CSV_SCHEMA)
    assert collect_rows(exported.rows, "pdf_path") == collect_rows(
        sampled.rows, "pdf_path"
    )


def test_end_to_end_restart_skips_completed_stages(spark, tmp_path, output):
    relevant_pdf = make_pdf(*[INDONESIAN_TEXT] * 3)
    rejected_pdf = make_pdf(*[ENGLISH_TEXT] * 3)
    files = {"a.pdf": relevant_pdf, "broken.pdf": relevant_pdf, "c.pdf": rejected_pdf}
    folder = make_tree(tmp_path / "in", files)
    client = FakeOcr(tmp_path / "calls")
    converter = HostedOcr(
        client.connect, str(tmp_path / "log"), limits=FAST_CALL_LIMITS
    )

    def run_job(bounds=PageBounds()):
        screening = Screening(StopWordJudge(), bounds)
        return end_to_end.folder_to_training_text(
            spark, folder, output, screening, converter
        )

    with stop_at(conversion, "write_csv"), pytest.raises(Stopped):
        run_job()
    calls_before_restart = client.calls()
    with stop_at(end_to_end, "build_filter_manifest"):
        result = run_job()
    assert client.calls() == calls_before_restart
    assert result.report["filter"]["relevant"] == 2
    assert result.report["export"] == {"written": 1, "set_aside": 1}
    training_df = read_csv(spark, f"{output}/training.csv", TRAINING_CSV_SCHEMA)
    assert collect_rows(training_df) == [(f"file:{folder}/a.pdf", "Text of a")]
    not_converted_df = spark.read.csv(f"{output}/not_converted.csv", header=True)
    assert collect_rows(not_converted_df) == [
        (f"file:{folder}/broken.pdf", "3", "failed")
    ]
    with pytest.raises(ValueError, match="new folder"):
        run_job(PageBounds(min_pages=6))


@pytest.mark.parametrize("changed", ["source", "decoder", "judge", "rule_set"])
def test_restart_rejects_changed_input_or_config(spark, empty_dir, output, changed):
    def start_job(changed=None):
        files_df = make_file_df(
            spark, {"b.pdf" if changed == "source" else "a.pdf": make_pdf("x")}
        )
        extract_pages = (lambda _: ["x"]) if changed == "decoder" else (lambda _: ["y"])
        stop_word_rule = replace(
            StopWordRule(), excerpt_chars=9 if changed == "judge" else None
        )
        screening = Screening(
            StopWordJudge(stop_word_rule), decoder=python_decoder(extract_pages)
        )
        cleaning_rules = markdown_rules("Figure" if changed == "rule_set" else "Gambar")
        with stop_at(end_to_end, "run_unfinished"):
            ocr = build_replay_ocr(spark, empty_dir)
            end_to_end.folder_to_training_text(
                spark, files_df, output, screening, ocr, cleaning_rules
            )

    for _ in range(2):
        with pytest.raises(Stopped):
            start_job()
    with pytest.raises(ValueError, match=f"another {changed};"):
        start_job(changed)


def test_offline_job_partitions_outputs_by_subset(spark, tmp_path, output):
    relevant_pdf = make_pdf(INDONESIAN_TEXT, "(1)", "")
    rejected_pdf = make_pdf(*[ENGLISH_TEXT] * 3)
    files = {
        "x/a.pdf": relevant_pdf,
        "y/a.pdf": rejected_pdf,
        "y/b.pdf": relevant_pdf,
        "y/c.pdf": b"<html>",
    }
    scrape_dir = make_tree(tmp_path / "scrape", files)

    def run_job():
        return end_to_end.scrape_to_training_text_offline(
            spark, scrape_dir, output, subset_size=2
        )

    with stop_at(end_to_end, "write_csv", call=2), pytest.raises(Stopped):
        run_job()
    with stop_at(end_to_end, "check_and_stage"), stop_at(Screening, "apply"):
        result = run_job()
    assert collect_rows(
        result.rows, "dest_name", "subset_id", "extracted_meaningful_text"
    ) == [
        ("a.pdf", 1, INDONESIAN_TEXT),
        ("b.pdf", 2, INDONESIAN_TEXT),
    ]
    assert read_tree(f"{output}/subsets") == {
        "subset_1/a.pdf": relevant_pdf,
        "subset_1/a_1.pdf": rejected_pdf,
        "subset_2/b.pdf": relevant_pdf,
    }
    first_partition_dir = f"{output}/filter_manifest.csv/subset_id=1"
    first_partition_df = read_csv(
        spark, first_partition_dir, FILTER_MANIFEST_CSV_SCHEMA
    )
    assert collect_rows(first_partition_df, "is_relevant") == [(False,), (True,)]
    assert {"subset_id=1", "subset_id=2"} <= set(os.listdir(f"{output}/training.csv"))
    assert result.report["collate"] == {
        "found": 4,
        "copied": 3,
        "rejected": {"unreadable": 1},
    }
    merged = manifest_store.merge_filter_manifests(
        spark, f"{output}/filter_manifest.csv", output
    )
    assert collect_rows(merged.rows, "subset_id") == [(1,), (1,), (2,)]
    make_tree(tmp_path / "scrape", {"new.pdf": relevant_pdf})
    with pytest.raises(ValueError, match="another source"):
        run_job()
