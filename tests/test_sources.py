"""Tests for folder scans, the file sink, CSV I/O and stored tables."""

import hashlib
import os
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, when

from prosemill.sources import file_sink, folder_scan, stored_table
from prosemill.sources.csv_files import read_csv, write_csv
from prosemill.sources.file_sink import commit_staged_files, stage_files, write_files
from prosemill.sources.scratch import checkpoint, new_scratch_path
from prosemill.sources.stored_table import StoredTable, UpsertedTable
from prosemill.sources.task_io import FileSystems, MountedFileSystem, RemoteFileSystem
from tests.awkward_corpus import generate_text
from tests.support import (
    START_TIME,
    make_file_df,
    make_df,
    make_tree,
    read_tree,
    collect_rows,
)

EDGE_CASE_TREE = {
    ".hidden": b"1",
    "_meta/_empty.pdf": b"",
    "a b/c+d%20[1]{x}*.pdf": b"22",
    "a b/x:y;'\"\\.pdf": b"333",
    "1/2/3/4/5/6/é📄\n.gz": b"\xff",
    **{f"wide/{i}/f": b"w" for i in range(12)},
}


def test_tree_scan_finds_every_file_once_under_its_literal_name(spark, tmp_path):
    root = make_tree(tmp_path / "root 100%25", EDGE_CASE_TREE)
    os.symlink(root, f"{root}/1/loop")
    expected = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in EDGE_CASE_TREE.items()
    ]
    assert collect_rows(folder_scan.scan_file_tree(spark, root + "/")) == sorted(
        expected
    )


def test_recursive_listing_uses_multiple_passes_when_tasks_hit_folder_limit(
    spark, tmp_path
):
    root = make_tree(tmp_path, EDGE_CASE_TREE)
    listing_df = folder_scan.list_folder(
        spark, root, recursive=True, folders_per_task=1
    )
    expected = [
        (f"file:{root}/{name}", len(content))
        for name, content in EDGE_CASE_TREE.items()
    ]
    assert collect_rows(listing_df, "path", "length") == sorted(expected)


def test_flat_listing_ignores_subfolders(spark, tmp_path):
    root = make_tree(tmp_path, EDGE_CASE_TREE)
    os.utime(f"{root}/.hidden", (START_TIME.timestamp(), START_TIME.timestamp()))
    assert collect_rows(folder_scan.list_folder(spark, root)) == [
        (f"file:{root}/.hidden", START_TIME, 1)
    ]


def test_flat_listing_distributes_stat_calls_across_tasks(spark, tmp_path, monkeypatch):
    class PartitionIdFileSystem(MountedFileSystem):
        def resolve(self, location):
            return self, location.removeprefix("file:")

        def describe(self, path):
            return 0, TaskContext.get().partitionId()

    monkeypatch.setattr(folder_scan, "FileSystems", PartitionIdFileSystem)
    root = make_tree(tmp_path, {f"{i}.pdf": b"" for i in range(60)})
    files_per_task = collect_rows(
        folder_scan.list_folder(spark, root).groupBy("length").count(), "count"
    )
    assert len(files_per_task) == spark.sparkContext.defaultParallelism and max(
        files_per_task
    ) < (40,)


def test_non_utf8_names_are_reported_as_unreadable(spark, tmp_path):
    names = map(os.fsdecode, [b"caf\xe9/a.pdf", b"th\xe9.pdf"])
    root = make_tree(tmp_path, dict.fromkeys(names, b"x"))
    assert collect_rows(folder_scan.scan_file_tree(spark, root)) == [
        ("caf\N{REPLACEMENT CHARACTER}", None, None),
        ("th\N{REPLACEMENT CHARACTER}.pdf", None, None),
    ]


def test_missing_root_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        folder_scan.scan_file_tree(spark, str(tmp_path / "missing"))


def stage_and_place(files, folder, name):
    return commit_staged_files(checkpoint(stage_files(files, folder)), folder, name)


@pytest.mark.parametrize("write", [write_files, stage_and_place])
def test_files_with_invalid_or_conflicting_names_are_quarantined(
    spark, tmp_path, write
):
    folder = make_tree(
        tmp_path / "folder", {"taken": b"old", "same": b"same", "sub/x": b"x"}
    )
    rejected_names = [
        "taken",
        "../escape",
        "/absolute",
        "x" * 300,
        "nul\0",
        "taken/below",
        "sub",
    ]
    contents = {
        name: name.encode() for name in [*rejected_names, "same", "new/file"]
    } | {"void": None}
    results_df = write(make_file_df(spark, contents), folder, col("path"))
    results = results_df.collect()
    assert results_df.select("*").collect() == results, "a retry must change nothing"

    assert {result.path for result in results if result.set_aside} == set(
        rejected_names
    )
    for result in results:
        location = result.stored_path
        stored_content = location and Path(location.removeprefix("file:")).read_bytes()
        assert stored_content == contents[result.path]
    expected_tree = {
        "taken": b"old",
        "same": b"same",
        "sub/x": b"x",
        "new/file": b"new/file",
    }
    assert read_tree(Path(folder)) == expected_tree
    assert os.listdir(tmp_path) == ["folder"]


def test_unshared_output_folder_is_not_created_on_executor_local_disk(
    spark, output, monkeypatch
):
    monkeypatch.setattr(file_sink, "make_folder", Mock())
    with pytest.raises(Exception, match="is the mount shared"):
        write_files(make_file_df(spark, {"a": b"x"}), output, col("path")).collect()
    assert not os.path.exists(output)


def test_remote_file_system_adapter(tmp_path):
    fs = RemoteFileSystem(
        arrow_fs.SubTreeFileSystem(str(tmp_path), arrow_fs.LocalFileSystem())
    )
    fs.make_folder("a/staging")
    fs.write("a/b%20.gz", b"plain", None, "a/staging")
    with fs.open("a/b%20.gz") as file:
        assert file.read() == (tmp_path / "a/b%20.gz").read_bytes() == b"plain"
    entries = {(entry.name, entry.is_folder, entry.length) for entry in fs.entries("a")}
    assert entries == {("b%20.gz", False, 5), ("staging", True, 0)}
    with pytest.raises(FileNotFoundError):
        fs.open("a/missing")


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_local_paths_are_not_percent_decoded(prefix):
    assert FileSystems().resolve(f"{prefix}/a:b/c%20#d?")[1] == "/a:b/c%20#d?"


@pytest.mark.parametrize("width", [1, 2])
def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, output, width):
    rng = random.Random(8)
    tokens = [
        *',"\\\n\r \t#a\0é📄',
        "\r\n",
        '""',
        "null",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    rows = [
        tuple(rng.choice([None, generate_text(rng, tokens, 6)]) for _ in range(width))
        for _ in range(5_000)
    ]
    schema = ", ".join(f"c{i} string" for i in range(width))
    rows.append(tuple(f"c{i}" for i in range(width)))
    assert write_csv(make_df(spark, rows, schema), output) == len(rows)
    expected_df = make_df(
        spark, [tuple(value or None for value in row) for row in rows], schema
    )
    assert collect_rows(read_csv(spark, output, schema)) == collect_rows(expected_df)


def test_write_csv_overwrites_previous_export_but_not_other_files(spark, output):
    write_csv(spark.range(9), output)
    write_csv(spark.range(2), output)
    Path(output, "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(5), output)
    assert collect_rows(read_csv(spark, f"{output}/*.csv", "id bigint")) == [(0,), (1,)]


def test_failed_commit_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output, "id bigint")
    assert collect_rows(table.latest()) == []
    table.commit(spark.range(2))
    failing_df = spark.range(9).select(
        when(col("id") < 8, 7).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.commit(failing_df.toDF("id"))
    assert collect_rows(table.latest()) == [(0,), (1,)]
    table.commit(spark.range(5, 6))
    assert collect_rows(table.latest()) == [(5,)]
    assert collect_rows(table.read()) == [(0,), (1,), (5,)]
    assert collect_rows(table.unseen(spark.range(3), "id")) == [(2,)]


def test_numbered_commit_is_idempotent(spark, output):
    table = StoredTable(spark, output, "id bigint")
    table.commit(spark.range(1), number=4)
    assert (
        collect_rows(table.commit(spark.range(9), number=4))
        == collect_rows(table.read())
        == [(0,)]
    )


def test_compaction_limits_commit_count_and_preserves_all_rows(
    spark, output, monkeypatch
):
    def open_table():
        return StoredTable(spark, output, "id bigint", compact=True)

    monkeypatch.setattr(stored_table, "MERGED_COMMITS", 3)
    for i in range(13):
        open_table().commit(spark.range(i, i + 1), i)
        assert len(open_table().commits()) <= 5
    assert list(open_table().commits()) == [8, 11, 12]
    assert collect_rows(open_table().commit(spark.range(99), number=12)) == [(12,)]
    assert collect_rows(open_table().read()) == [(i,) for i in range(13)]
    with pytest.raises(ValueError, match="past commit 0"):
        open_table().commit(spark.range(99), number=0)


def test_upserts_supersede_earlier_rows_and_trigger_compaction(spark, output):
    schema = "key string, value int"
    table = UpsertedTable(spark, output, schema, key="key")
    table.upsert(make_df(spark, [("a", 0), ("b", 0)], schema))
    for value, expected_commit_count in enumerate([2, 3, 4, 2], start=1):
        table.upsert(make_df(spark, [("a", value)], schema))
        assert collect_rows(table.latest()) == [("a", value), ("b", 0)]
        assert len(table.commits()) == expected_commit_count


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "trial")
