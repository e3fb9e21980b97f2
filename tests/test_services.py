"""Tests for the hosted model and OCR jobs, using fake clients."""

from dataclasses import replace

import pytest

from prosemill.operators.screening import Screening
from prosemill.plans.conversion import build_text_manifest
from prosemill.plans.filtering import (
    build_filter_manifest,
    list_unsettled_files,
    screened_table,
)
from prosemill.reports.ocr import compute_job_timings
from prosemill.schemas import (
    FILTER_MANIFEST_CSV_SCHEMA,
    TEXT_MANIFEST_CSV_SCHEMA,
    column_names,
)
from prosemill.services.judges import HostedModel
from prosemill.services.ocr import HostedOcr
from prosemill.sources.csv_files import read_csv, write_csv
from prosemill.sources.stored_table import StoredTable
from tests.fake_services import FAST_CALL_LIMITS, FakeModel, FakeOcr
from tests.support import (
    DAMAGED_PAGE,
    Stopped,
    make_file_df,
    make_df,
    make_pdf,
    make_tree,
    collect_rows,
    stop_at,
)


def test_model_is_called_once_per_distinct_eligible_text_and_retried_only_on_failure(
    spark, tmp_path, output
):
    folder = make_tree(
        tmp_path / "pdfs",
        {
            "a.pdf": make_pdf("yes", 'a "b",', "c"),
            "copy.pdf": make_pdf("yes", 'a "b",', "c"),
            "damaged.pdf": make_pdf("torn", DAMAGED_PAGE, ""),
            "flaky.pdf": make_pdf("flaky", "", ""),
            "no.pdf": make_pdf("no", "", ""),
            "short.pdf": make_pdf("short"),
            "unreadable.pdf": b"<html>",
            "upper.PDF": make_pdf("upper", "", ""),
        },
    )
    model = FakeModel(tmp_path / "calls")
    screening = Screening(
        HostedModel(model.connect, str(tmp_path / "log"), limits=FAST_CALL_LIMITS)
    )

    first_run = build_filter_manifest(spark, folder, output, screening)
    assert model.calls() == {"yes": 1, "no": 1, "flaky": 2}
    assert first_run.report == {
        "listed": 7,
        "readable": 6,
        "within_bounds": 5,
        "extracted": 4,
        "failed_calls": 1,
        "relevant": 2,
    }
    screened_df = screened_table(spark, output).latest()
    assert [
        row[1:]
        for row in collect_rows(screened_df, "pdf_path", "verdict_basis", "error")
    ] == [
        ("json", None),
        ("json", None),
        ("never_asked", "damaged page"),
        ("failed", None),
        ("json", None),
        (None, None),
        (None, "unreadable file"),
    ]

    second_run = build_filter_manifest(spark, folder, output, screening)
    assert model.calls() == {"yes": 1, "no": 1, "flaky": 3}
    assert [row[2] for row in collect_rows(second_run.rows)] == [
        True,
        True,
        False,
        True,
        False,
    ]
    written_df = read_csv(
        spark, f"{output}/filter_manifest.csv", FILTER_MANIFEST_CSV_SCHEMA
    )
    assert collect_rows(written_df) == collect_rows(second_run.rows)


def test_work_list_rerun_retries_listed_files_and_preserves_other_rows(spark, tmp_path):
    texts = {"a.pdf": "yes", "b.pdf": "torn", "c.pdf": "no", "copy.pdf": "yes"}
    files_df = make_file_df(
        spark, {name: make_pdf(text, "", "") for name, text in texts.items()}
    )
    model = FakeModel(tmp_path / "calls")
    output = str(tmp_path / "run [1]")
    judge = HostedModel(model.connect, str(tmp_path / "log"), limits=FAST_CALL_LIMITS)

    def run_screening(work_list=None):
        result = build_filter_manifest(
            spark, files_df, output, Screening(judge), work_list
        )
        return [
            verdict
            for _, verdict in collect_rows(result.rows, "pdf_path", "is_relevant")
        ]

    def list_unresolved():
        result = list_unsettled_files(spark, files_df, judge.log(spark).read(), output)
        return collect_rows(result.rows, "pdf_path", "reason")

    assert run_screening() == run_screening() == [True, False, False, True]
    assert model.calls() == {"yes": 1, "torn": 1, "no": 1}
    assert list_unresolved() == [("b.pdf", "fallback"), ("copy.pdf", "never_asked")]
    assert run_screening(f"{output}/work_list.csv") == [True, True, False, True]
    assert model.calls() == {"yes": 1, "torn": 2, "no": 1}
    assert list_unresolved() == []


def test_replies_from_completed_batches_are_reused_after_interruption(spark, tmp_path):
    rows = [(f"{i}.pdf", f"word{i}", None) for i in range(12)]
    documents_df = make_df(
        spark, rows, "pdf_path string, ocr_text string, error string"
    )
    model = FakeModel(tmp_path / "calls")
    small_batch_limits = replace(FAST_CALL_LIMITS, calls_per_task=2)
    judge = HostedModel(model.connect, str(tmp_path / "log"), limits=small_batch_limits)
    with stop_at(StoredTable, "commit", call=2), pytest.raises(Stopped):
        judge.judge(documents_df)
    assert 0 < model.calls().total() <= 6
    assert judge.judge(documents_df).filter("verdict_basis = 'json'").count() == 12
    assert model.calls() == {text: 1 for _, text, _ in rows}


def test_conversion_records_each_outcome_and_resumes_without_duplicate_submissions(
    spark, tmp_path, output
):
    names = ["a b", "broken", "lost", "refused", "slow", "unwanted"]
    folder = make_tree(
        tmp_path / "pdfs", {f"{name}.pdf": make_pdf(name) for name in names}
    )
    manifest_names = ["a%20b", "a%20b", "broken", "gone", *names[2:]]
    rows = [
        (f"file:{folder}/{name}.pdf", 3, name != "unwanted", "x\ny")
        for name in manifest_names
    ]
    manifest_path = str(tmp_path / "manifest.csv")
    write_csv(
        make_df(spark, [*rows, (None, 3, True, "x")], FILTER_MANIFEST_CSV_SCHEMA),
        manifest_path,
    )
    client = FakeOcr(tmp_path / "calls")
    service = HostedOcr(
        client.connect,
        str(tmp_path / "log"),
        deadline_seconds=0,
        limits=FAST_CALL_LIMITS,
    )

    def collect_outcomes(result):
        sorted_rows = collect_rows(
            result.rows, "pdf_path", "outcome", "extracted_meaningful_text"
        )
        return [row[1:] for row in sorted_rows]

    first_run = build_text_manifest(spark, manifest_path, output, service)
    assert collect_outcomes(first_run) == [
        ("converted", "Text of a%20b"),
        ("converted", "Text of a%20b"),
        ("failed", 'Error in processing PDF: {"status": "error"}'),
        ("no_job", f"Error: No pdf_id in the response for file:{folder}/gone.pdf"),
        ("fetch_failed", None),
        ("no_job", f"Error: No pdf_id in the response for file:{folder}/refused.pdf"),
        ("unfinished", None),
        ("not_submitted", None),
    ]
    assert first_run.report == {"converted": 2, "cleaned": 5, "written": 8}

    client.recovered = True
    calls_before = client.calls()
    second_run = build_text_manifest(spark, manifest_path, output, service)
    expected_new_calls = [
        "submit refused",
        "poll slow",
        "fetch slow",
        "poll lost",
        "fetch lost",
    ]
    assert client.calls() - calls_before == dict.fromkeys(expected_new_calls, 1)
    assert second_run.report == {"converted": 4, "cleaned": 7, "written": 8}
    written_df = read_csv(
        spark, f"{output}/text_manifest.csv", TEXT_MANIFEST_CSV_SCHEMA
    )
    assert collect_rows(written_df) == collect_rows(
        second_run.rows, *column_names(TEXT_MANIFEST_CSV_SCHEMA)
    )

    replace(service, retry_failed=True).convert(second_run.rows.select("pdf_path"))
    assert (client.calls()["submit broken"], client.calls()["submit slow"]) == (2, 1)


def test_pending_jobs_are_polled_to_completion_and_appear_in_timings_report(
    spark, tmp_path
):
    files_df = make_file_df(
        spark, {"quick.pdf": make_pdf("a"), "queued.pdf": make_pdf("b")}
    )
    client = FakeOcr(tmp_path / "calls")
    service = HostedOcr(
        client.connect,
        str(tmp_path / "log"),
        files_df,
        poll_seconds=0,
        limits=FAST_CALL_LIMITS,
    )
    converted_df = service.convert(files_df.selectExpr("path AS pdf_path"))
    assert collect_rows(converted_df, "outcome") == [("converted",)] * 2
    logs = service.logs(spark).recorded()
    timings_df = compute_job_timings(logs.submissions, logs.polls)
    assert collect_rows(timings_df, "pdf_id", "polls") == [("queued", 2), ("quick", 1)]


def test_stalled_job_does_not_block_later_batches(spark, tmp_path):
    class StalledFirstJobOcr(FakeOcr):
        def status(self, pdf_id):
            first_submission = min(
                self.folder.glob("submit *"), key=lambda call: call.stat().st_mtime_ns
            )
            other_jobs_pending = len(list(self.folder.glob("fetch *"))) < 8
            if first_submission.name.split()[1] == pdf_id and other_jobs_pending:
                return '{"status": "working"}'
            return '{"status": "completed"}'

    files_df = make_file_df(spark, {f"{i}.pdf": make_pdf("a") for i in range(9)})
    service = HostedOcr(
        StalledFirstJobOcr(tmp_path / "calls").connect,
        str(tmp_path / "log"),
        files_df,
        poll_seconds=0.1,
        deadline_seconds=120,
        limits=replace(FAST_CALL_LIMITS, tasks=2, calls_per_task=3),
    )
    converted_df = service.convert(files_df.selectExpr("path AS pdf_path"))
    assert len(service.logs(spark).submissions.commits()) > 1
    assert collect_rows(converted_df, "outcome") == [("converted",)] * 9


def test_extra_batch_adds_only_spark_jobs_to_commit_submit_poll_and_fetch(
    spark, tmp_path
):
    def count_spark_jobs(num_batches):
        contents = {f"{i}.pdf": make_pdf("a") for i in range(2 * num_batches)}
        files_df = make_file_df(spark, contents).coalesce(1)
        folder = tmp_path / str(num_batches)
        limits = replace(FAST_CALL_LIMITS, tasks=2, calls_per_task=1)
        service = HostedOcr(
            FakeOcr(folder).connect, f"{folder}-log", files_df, limits=limits
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(folder))
        try:
            converted_df = service.convert(files_df.selectExpr("path AS pdf_path"))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert collect_rows(converted_df, "outcome") == [("converted",)] * len(contents)
        assert len(service.logs(spark).submissions.commits()) == num_batches
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(folder)))

    assert count_spark_jobs(2) - count_spark_jobs(1) <= 6
