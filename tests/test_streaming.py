"""Tests for the streaming jobs, including recovery after a restart. Log rows are synthetic."""

import hashlib
import os
import posixpath
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from prosemill.operators.screening import Screening
from prosemill.plans.collate import CollatedFolder
from prosemill.queries import files_sql, streams, streams_sql
from prosemill.schemas import TABLE_SCHEMAS
from prosemill.services.judges import ReplayJudge, StopWordJudge
from prosemill.sources.stored_table import StoredTable
from prosemill.sources.tables import read_table
from prosemill.streaming import files, monitors, texts
from prosemill.streaming.folders import read_folder_stream, start_file_discovery
from prosemill.streaming.runtime import (
    RunOptions,
    replay_as_stream,
    read_landing_stream,
)
from tests.support import (
    INDONESIAN_TEXT,
    make_arrow_table,
    assert_same_table,
    make_timestamp,
    make_file_rows,
    make_df,
    make_pdf,
    make_tree,
    read_tree,
    collect_rows,
    run_sql,
    stop_at,
    read_table_rows,
)


@pytest.fixture
def land(spark, tmp_path):
    """Write rows to a table's landing folder as one Parquet file and return the folder's stream."""

    def write_landing_file(table, rows, modified=None, files_per_batch=100):
        folder = tmp_path / "landing 100%" / table
        folder.mkdir(parents=True, exist_ok=True)
        file = tmp_path / f"{uuid.uuid4().hex}[1].parquet"
        pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[table]), file)
        if modified:
            os.utime(file, (modified.timestamp(), modified.timestamp()))
        file.rename(folder / file.name)
        return read_landing_stream(spark, str(folder), table, files_per_batch)

    return write_landing_file


def crash_after_commit(start_query, call=1):
    """Fail a query after it writes a batch's output but before Spark checkpoints the batch."""
    with stop_at(StoredTable, "commit", call, before=StoredTable.commit):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()


@pytest.mark.parametrize("splits", [1, 7])
def test_table_replays_in_micro_batches_with_rocksdb_state_store(
    spark, sample_dir, tmp_path, output, splits
):
    polls = read_table(spark, sample_dir, "ocr_polls").repartition(splits)
    stream = replay_as_stream(polls, "ocr_polls", str(tmp_path / "cut [1]"), batches=3)
    query = monitors.start_job_tracking(stream, output)
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == polls.count()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    expected = run_sql(streams_sql.JOB_STATUS, sample_dir)
    assert_same_table(monitors.read_job_status(spark, output).toArrow(), expected)


def test_streaming_collation_keeps_names_unique_and_renames_only_on_collision(
    spark, data_dir
):
    rows = collect_rows(streams.stream_collate_pdfs(spark, data_dir))
    contents = {
        file["path"]: file["content"]
        for file in read_table_rows(data_dir, "scraped_files")
    }
    existing_names = {
        posixpath.basename(file["path"])
        for file in read_table_rows(data_dir, "collated_files")
    }
    assigned_names = {name for _, name, _ in rows}
    valid_paths = run_sql(files_sql.VALID_PATHS, data_dir)["path"].to_pylist()

    expected_paths = (
        path for path in valid_paths if len(posixpath.basename(path).encode()) < 256
    )
    assert [path for path, _, _ in rows] == sorted(expected_paths)
    assert len(assigned_names) == len(rows) and not assigned_names & existing_names
    for path, name, digest in rows:
        assert digest == hashlib.sha256(contents[path]).hexdigest()
        original_name = posixpath.basename(path)
        if name != original_name:
            stem, extension = map(re.escape, posixpath.splitext(original_name))
            assert original_name in existing_names | assigned_names and re.fullmatch(
                f"{stem}_[1-9][0-9]*{extension}", name
            )


def test_collation_is_idempotent_on_batch_replay(spark, land, output):
    def land_scraped_files(contents):
        return land(
            "scraped_files",
            [(row[0], "site", *row[1:]) for row in make_file_rows(contents)],
        )

    stream = land_scraped_files({"y/a.pdf": make_pdf("one"), "y/b.pdf": b"<html>"})
    crash_after_commit(lambda: files.start_collation(stream, output), call=3)
    files.start_collation(
        land_scraped_files({"x/a.pdf": make_pdf("two")}), output
    ).awaitTermination()
    assert read_tree(output) == {"a.pdf": make_pdf("one"), "a_1.pdf": make_pdf("two")}
    assert collect_rows(CollatedFolder(spark, output).rejected()) == [
        ("y/b.pdf", "unreadable")
    ]
    copied_df = CollatedFolder(spark, output).log.copied()
    assert collect_rows(copied_df, "path") == [("x/a.pdf",), ("y/a.pdf",)]


def test_filtering_writes_each_file_once_regardless_of_age(spark, land, output):
    def start_query(contents, **options):
        stream = land("collated_files", make_file_rows(contents), **options)
        return files.start_filtering(stream, output, Screening(StopWordJudge()))

    pdf = make_pdf(*[INDONESIAN_TEXT] * 3)
    crash_after_commit(lambda: start_query({"a.pdf": pdf, "bad.pdf": None}))
    start_query({"b.pdf": pdf}, modified=make_timestamp(days=-900)).awaitTermination()
    manifest = files.read_filter_manifest(spark, output)
    assert collect_rows(manifest, "pdf_path", "is_relevant") == [
        ("a.pdf", True),
        ("b.pdf", True),
    ]
    assert collect_rows(files.read_batch_counts(spark, output)) == [
        (0, 2, 1),
        (1, 1, 1),
    ]


def test_folder_stream_includes_hidden_files_and_rejects_empty_file(
    spark, tmp_path, output
):
    pdfs = {
        name: make_pdf(name) for name in ("a.pdf", "_b.pdf", ".c.pdf", "_site/d.pdf")
    }
    source_dir = make_tree(tmp_path / "scrape [1]", pdfs | {"empty.pdf": b""})
    files.start_collation(
        read_folder_stream(spark, source_dir, output), output
    ).awaitTermination()
    assert read_tree(output) == {
        posixpath.basename(name): pdf for name, pdf in pdfs.items()
    }
    rejected_df = CollatedFolder(spark, output).rejected()
    assert collect_rows(rejected_df) == [(f"file:{source_dir}/empty.pdf", "unreadable")]


def test_file_discovery_adds_new_files_once(spark, tmp_path, output):
    root = make_tree(tmp_path / "in", {"_a.pdf": b""})
    seen_paths = []
    stream = read_folder_stream(spark, root, output)
    make_tree(tmp_path / "in", {"_b.pdf": b""})
    discovery_query = start_file_discovery(
        spark, root, output, every="100 milliseconds"
    )
    while len(discovery_query.recentProgress) < 2:
        discovery_query.awaitTermination(0.2)
    discovery_query.stop()
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: seen_paths.extend(collect_rows(batch_df, "path"))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen_paths) == [(f"file:{root}/_a.pdf",), (f"file:{root}/_b.pdf",)]


@pytest.fixture
def shuffled_per_batch(spark, monkeypatch):
    """Collect the shuffle write record count of each micro-batch from Spark's stage metrics."""
    context = spark.sparkContext._jsc.sc()
    counts = []
    original_foreach_batch = DataStreamWriter.foreachBatch
    tracker = spark.sparkContext.statusTracker()

    def instrumented_foreach_batch(writer, write_batch):
        counted_job_ids = set()

        def write_and_count(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            context.listenerBus().waitUntilEmpty()
            job_ids = tracker.getJobIdsForGroup(
                context.getLocalProperty("spark.jobGroup.id")
            )
            stage_ids = {
                s
                for job_id in set(job_ids) - counted_job_ids
                for s in tracker.getJobInfo(job_id).stageIds
            }
            counted_job_ids.update(job_ids)
            tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
            attempts = map(context.statusStore().lastStageAttempt, tracked_stage_ids)
            counts.append(sum(attempt.shuffleWriteRecords() for attempt in attempts))

        return original_foreach_batch(writer, write_and_count)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", instrumented_foreach_batch)
    return counts


@pytest.mark.parametrize("job", ["collation", "filtering", "pairing"])
def test_shuffle_size_does_not_grow_across_batches(
    spark, land, output, shuffled_per_batch, job
):
    def make_stream(table, make_row):
        for batch_index in range(10):
            stream = land(
                table,
                [make_row(n) for n in range(batch_index, 200, 10)],
                make_timestamp(days=batch_index),
                1,
            )
        return stream

    def make_file_row(n):
        return f"{n}.pdf", make_timestamp(), 1, make_pdf("a", "b", "c")

    if job == "collation":
        query = files.start_collation(
            make_stream("collated_files", make_file_row), output
        )
        table = CollatedFolder(spark, output).names
    elif job == "filtering":
        recorded_verdicts = [(f"{n}.pdf", "json", True) for n in range(5_000)]
        schema = "pdf_path string, basis string, is_relevant boolean"
        judge = ReplayJudge(make_df(spark, recorded_verdicts, schema))
        query = files.start_filtering(
            make_stream("collated_files", make_file_row), output, Screening(judge)
        )
        table = StoredTable(spark, f"{output}/screened", "pdf_path string")
    else:
        submissions = make_stream(
            "ocr_submissions",
            lambda n: (n, "", make_timestamp(), "", f'{{"pdf_id": "{n}"}}'),
        )
        downloads = make_stream(
            "markdown_files", lambda n: (str(n), make_timestamp(), 200, "text")
        )
        query = texts.start_download_join(submissions, downloads, output)
        table = texts.get_converted_text_table(spark, output)
    query.awaitTermination()
    assert len(shuffled_per_batch) == 10 and table.read().count() == 200
    assert 0 < max(shuffled_per_batch[2:]) <= 1.05 * shuffled_per_batch[1] < 1_000
    assert len(table.commits()) == 3


def test_filtering_reads_local_folder_incrementally(spark, tmp_path, output):
    for name in ("a b%20.pdf", "c.pdf"):
        folder = make_tree(tmp_path / "in", {name: make_pdf(*[INDONESIAN_TEXT] * 3)})
        stream = read_folder_stream(spark, folder, output)
        files.start_filtering(
            stream, output, Screening(StopWordJudge())
        ).awaitTermination()
    manifest = files.read_filter_manifest(spark, output)
    expected = [(f"file:{folder}/a b%20.pdf",), (f"file:{folder}/c.pdf",)]
    assert collect_rows(manifest, "pdf_path") == expected


def test_each_download_is_cleaned_or_quarantined_once(spark, land, output):
    stream = land(
        "markdown_files",
        [("a", make_timestamp(), 200, "x [1]"), ("b", make_timestamp(), None, "page")],
    )
    crash_after_commit(lambda: texts.start_cleaning(stream, output))
    stream = land(
        "markdown_files",
        [("c", make_timestamp(days=-9), 200, ""), ("d", make_timestamp(), 200, None)],
    )
    texts.start_cleaning(stream, output).awaitTermination()
    cleaned_df = texts.get_clean_text_table(spark, output).read()
    assert collect_rows(cleaned_df, "pdf_id", "clean_text") == [("a", "x"), ("c", "")]
    assert collect_rows(
        texts.get_failed_download_table(spark, output).read(), "pdf_id"
    ) == [("b",), ("d",)]


@pytest.mark.parametrize("max_delay", [None, "3 days"])
def test_download_join_matches_regardless_of_arrival_order(
    spark, land, output, max_delay
):
    def make_submission_row(job_number):
        return (
            job_number,
            f"{job_number}.pdf",
            make_timestamp(),
            "{}",
            f'{{"pdf_id": "job{job_number}"}}',
        )

    def start_query(submitted_jobs, downloads):
        submission_stream = land(
            "ocr_submissions", list(map(make_submission_row, submitted_jobs))
        )
        download_rows = [
            (f"job{job_number}", timestamp, 200, f"text {job_number} [x]")
            for job_number, timestamp in downloads
        ]
        download_stream = land("markdown_files", download_rows)
        return texts.start_download_join(
            submission_stream, download_stream, output, max_delay=max_delay
        )

    crash_after_commit(
        lambda: start_query(
            [1, 2, 4, 5], [(1, make_timestamp()), (3, make_timestamp(hours=24))]
        )
    )
    late_downloads = [
        (2, make_timestamp(hours=1)),
        (4, make_timestamp(hours=24, microseconds=1)),
        (5, make_timestamp(microseconds=-1)),
    ]
    start_query([1, 3], late_downloads).awaitTermination()
    joined_df = texts.get_converted_text_table(spark, output).read()
    assert collect_rows(joined_df, "extracted_meaningful_text") == [
        ("text 1",),
        ("text 2",),
        ("text 3",),
    ]


def test_watermark_evicts_old_join_state(spark, land, output):
    def run_and_count_state_rows(day):
        response = f'{{"pdf_id": "job{day}"}}'
        submissions = land(
            "ocr_submissions",
            [(day, "a.pdf", make_timestamp(days=day), "{}", response)],
        )
        downloads = land(
            "markdown_files", [(f"job{day}", make_timestamp(days=day), 200, "text")]
        )
        query = texts.start_download_join(
            submissions, downloads, output, max_delay="3 days"
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert run_and_count_state_rows(day=0) == run_and_count_state_rows(day=30) > 0
    assert texts.get_converted_text_table(spark, output).read().count() == 2


def test_query_with_trigger_interval_keeps_processing_new_files(spark, land, output):
    stream = land("markdown_files", [("a", make_timestamp(), 200, "x")])
    query = texts.start_cleaning(
        stream, output, options=RunOptions(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        land("markdown_files", [("b", make_timestamp(), 200, "y")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(texts.get_clean_text_table(spark, output).read(), "pdf_id") == [
        ("a",),
        ("b",),
    ]


def test_late_poll_updates_job_status_after_restart(spark, land, output):
    def start_query(*polls):
        rows = [
            (
                n,
                job_id,
                make_timestamp(minutes=m),
                make_timestamp(),
                f'{{"status": "{s}"}}',
            )
            for n, job_id, m, s in polls
        ]
        return monitors.start_job_tracking(land("ocr_polls", rows), output)

    crash_after_commit(
        lambda: start_query((1, "a", 5, "completed"), (2, "b", 0, "queued"))
    )
    start_query(
        (3, "a", 4, "error"), (4, "c", 1, "queued"), (5, "c", 61, "queued")
    ).awaitTermination()
    assert collect_rows(monitors.read_job_status(spark, output)) == [
        (
            "a",
            "error",
            make_timestamp(minutes=4),
            make_timestamp(minutes=4),
            make_timestamp(minutes=5),
            False,
        ),
        ("b", "pending", None, make_timestamp(), make_timestamp(), True),
        (
            "c",
            "pending",
            None,
            make_timestamp(minutes=1),
            make_timestamp(minutes=61),
            False,
        ),
    ]


@pytest.mark.parametrize("max_delay", [None, "3 days"])
def test_redelivered_reply_is_deduplicated_after_restart(
    spark, land, output, max_delay
):
    def start_query(*replies):
        rows = [
            (reply_id, "a.pdf", make_timestamp(minutes=m), 200, reply)
            for reply_id, m, reply in replies
        ]
        return monitors.start_verdict_counting(
            land("model_replies", rows), output, max_delay
        )

    crash_after_commit(lambda: start_query((1, 59, '{"answer": true}'), (2, 60, None)))
    start_query(
        (1, 59, '{"answer": true}'), (3, 0, "true?"), (4, 1, '{"answer": 1}')
    ).awaitTermination()
    assert collect_rows(monitors.read_hourly_verdicts(spark, output)) == [
        (make_timestamp(), 3, 2, 0, 1, 0, 1),
        (make_timestamp(hours=1), 1, 0, 1, 0, 1, 0),
    ]
