"""Tests for jobs that write named files to real directories, including interrupted runs."""

import os
from pathlib import Path

import pytest

from prosemill.plans import collate, split, text_files
from prosemill.sources.folder_scan import list_folder
from prosemill.sources.stored_table import StoredTable
from tests.support import (
    START_TIME,
    Stopped,
    make_file_df,
    make_pdf,
    make_tree,
    read_tree,
    collect_rows,
    stop_at,
    watch_batches,
)

SCRAPED_FILES = {
    "a/broken.pdf": make_pdf("x")[:-9],
    "a/paper.pdf": make_pdf("one"),
    "b/c/d/paper.pdf": make_pdf("two"),
    "b/notes.txt": make_pdf("three"),
    "e/_UPPER 100%.PDF": make_pdf("four"),
    "e/paper.pdf": make_pdf(""),
}
COLLATED_FILES = {
    "paper.pdf": b"earlier",
    "paper_1.pdf": make_pdf("one"),
    "paper_2.pdf": make_pdf("two"),
    "_UPPER 100%.PDF": make_pdf("four"),
}


@pytest.fixture
def scrape(tmp_path):
    return make_tree(tmp_path / "scrape", SCRAPED_FILES)


@pytest.fixture
def journals(tmp_path):
    return make_tree(tmp_path / "journals [all]", {"paper.pdf": b"earlier"})


def test_collate_preserves_content_and_mtime_without_overwriting(
    spark, scrape, journals
):
    os.utime(f"{scrape}/a/paper.pdf", (START_TIME.timestamp(), START_TIME.timestamp()))
    result = collate.collate_pdfs(spark, scrape, journals)
    assert result.report == {"found": 5, "copied": 3, "set_aside": 0}
    assert read_tree(journals) == COLLATED_FILES
    assert read_tree(scrape) == SCRAPED_FILES
    assert os.path.getmtime(f"{journals}/paper_1.pdf") == START_TIME.timestamp()
    folder = collate.CollatedFolder(spark, journals)
    new_files_df = list_folder(spark, journals).filter("path NOT LIKE '%/paper.pdf'")
    assert collect_rows(folder.listing()) == collect_rows(new_files_df)
    assert collect_rows(folder.rejected()) == [
        (f"file:{scrape}/a/broken.pdf", "unreadable"),
        (f"file:{scrape}/e/paper.pdf", "no_text"),
    ]


def test_collate_interrupted_before_commit_creates_no_duplicates(
    spark, scrape, journals
):
    def copy_without_commit(table, copy_results_df):
        copy_results_df.collect()

    with stop_at(
        StoredTable, "commit", call=3, before=copy_without_commit
    ), pytest.raises(Stopped):
        collate.collate_pdfs(spark, scrape, journals)
    assert read_tree(journals) == COLLATED_FILES

    make_tree(
        Path(scrape),
        {"0/paper.pdf": make_pdf("new"), "a/broken.pdf": make_pdf("mended")},
    )
    assert collate.collate_pdfs(spark, scrape, journals).report["copied"] == 5
    assert collate.collate_pdfs(spark, scrape, journals).report["copied"] == 5
    added_files = {"paper_3.pdf": make_pdf("new"), "broken.pdf": make_pdf("mended")}
    assert read_tree(journals) == COLLATED_FILES | added_files


def test_overlong_destination_name_counts_as_quarantined_not_copied(
    spark, tmp_path, output
):
    name, pdf = "x" * 251 + ".pdf", make_pdf("text")
    scrape = make_tree(tmp_path / "scrape", {f"a/{name}": pdf, f"b/{name}": pdf})
    result = collate.collate_pdfs(spark, scrape, output)
    assert result.report == {"found": 2, "copied": 1, "set_aside": 1}
    assert collect_rows(result.rows, "dest_name", "copied") == [
        (name, True),
        (None, False),
    ]
    ((stored_path,),) = collect_rows(result.rows.filter("set_aside"), "stored_path")
    assert Path(stored_path.removeprefix("file:")).read_bytes() == pdf


@pytest.mark.parametrize(("max_files", "found", "copied"), [(2, 2, 1), (0, 5, 3)])
def test_max_files_applies_before_validation(
    spark, scrape, output, max_files, found, copied
):
    report = collate.collate_pdfs(spark, scrape, output, max_files).report
    assert (report["found"], report["copied"], len(read_tree(output))) == (
        found,
        copied,
        copied,
    )


@pytest.mark.parametrize(
    "job",
    [collate.collate_pdfs, split.split_into_subsets, text_files.clean_markdown_files],
    ids=lambda job: job.__name__,
)
def test_missing_source_fails_before_anything_is_written(spark, tmp_path, output, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "missing"), output)
    assert not os.path.exists(output)


def test_split_rerun_appends_new_files_without_moving_existing_ones(
    spark, tmp_path, output
):
    source = make_tree(
        tmp_path / "in", dict.fromkeys(["b.pdf", "c.PDF", "d.pdf", "e.txt"], b"x")
    )
    report = split.split_into_subsets(spark, source, output, subset_size=2).report
    assert report["files"] == 3
    assert report["subsets"] == [f"{output}/subset_1", f"{output}/subset_2"]

    make_tree(tmp_path / "in", {"a.pdf": b"x", "z.pdf": b"x"})
    assert (
        split.split_into_subsets(spark, source, output, subset_size=2).report["files"]
        == 5
    )
    subset_ids = {"b.pdf": 1, "c.PDF": 1, "d.pdf": 2, "a.pdf": 2, "z.pdf": 3}
    expected_paths = [
        f"subset_{subset_id}/{name}" for name, subset_id in subset_ids.items()
    ]
    assert read_tree(output) == dict.fromkeys(expected_paths, b"x")
    with pytest.raises(ValueError, match="new folder"):
        split.split_into_subsets(spark, source, output, subset_size=3)


def test_trial_sample_copies_only_lowercase_pdf_extension_and_keeps_names(
    spark, tmp_path, output
):
    pdfs = {f"{i}.pdf": bytes([i]) for i in range(9)}
    source = make_tree(tmp_path / "in", pdfs | {f"{i}.PDF": b"" for i in range(50)})
    assert split.copy_trial_sample(spark, source, output, size=4).report == {"files": 4}
    assert len(read_tree(output)) == 4 and read_tree(output).items() <= pdfs.items()


def test_clean_markdown_rerun_overwrites_output_files(spark, tmp_path, output):
    files = {
        "a.md": b"# T\r\n(x\ry) \xc3\xa9 \xff",
        "_empty.md": b"",
        "b.mmd": b"other",
    }
    source = make_tree(tmp_path / "in", files)
    text_files.clean_markdown_files(spark, source, output)
    cleaned = "T (x y) é \N{REPLACEMENT CHARACTER}".encode()
    assert read_tree(output) == {"a.txt": cleaned, "_empty.txt": b""}
    make_tree(tmp_path / "in", {"a.md": b"new"})
    text_files.clean_markdown_files(spark, source, output)
    assert read_tree(output) == {"a.txt": b"new", "_empty.txt": b""}


def test_in_place_brace_removal_is_idempotent(spark, tmp_path, output):
    source = make_tree(
        tmp_path / "in", {"a.mmd": b"a{b{c}d}e", "b.mmd": b"{{x}} y", "c.mmd": b"z"}
    )
    after_one_pass = {"a.txt": b"a{bd}e", "b.txt": b"{} y", "c.txt": b"z"}
    text_files.clean_mmd_files(spark, source, output)

    def replace_one_file(*_args, **_kwargs):
        Path(output, "a.txt").write_bytes(after_one_pass["a.txt"])

    with stop_at(text_files, "write_files", before=replace_one_file), pytest.raises(
        Stopped
    ):
        text_files.remove_braces_in_place(spark, output)
    for replaced_count in (1, 0):
        result = text_files.remove_braces_in_place(spark, output)
        assert result.report == {"replaced": replaced_count}
        assert collect_rows(result.rows) == [
            ("a", "a{bd}e", 1),
            ("b", "{} y", 1),
            ("c", "z", 0),
        ]
        assert read_tree(output) == after_one_pass

    text_files.clean_mmd_files(spark, source, output)
    text_files.remove_braces_in_place(spark, output)
    assert read_tree(output) == after_one_pass


def test_collate_limits_arrow_batch_size(spark, output):
    contents = {f"{i}.pdf": make_pdf("x" * 500_000) for i in range(24)}
    files_df = make_file_df(spark, contents).coalesce(1)
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with watch_batches(files_df) as batch_sizes:
        collate.collate_pdfs(spark, files_df, output)
    assert 500_000 < max(batch_sizes.value) < 4_000_000
    assert read_tree(output) == contents
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
