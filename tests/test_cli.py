import json

import pytest

from prosemill.cli import main
from prosemill.plans.manifest_store import current_manifest_table
from prosemill.sources.csv_files import read_csv
from tests.fake_services import FakeModel, FakeOcr
from tests.support import INDONESIAN_TEXT, make_pdf, make_tree, collect_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_end_to_end_from_scraped_pdfs_to_training_text(
    spark, run, tmp_path, monkeypatch
):
    for name, client_cls in {"model": FakeModel, "ocr": FakeOcr}.items():
        monkeypatch.setitem(globals(), name, client_cls(tmp_path / name).connect)
    pdfs = {
        "x/a.pdf": make_pdf("yes", "b"),
        "y/a.pdf": make_pdf("no", "b"),
        "y/b.pdf": b"",
    }
    scrape_dir = make_tree(tmp_path / "scrape", pdfs)
    journals_dir, subsets_dir, out_dir = (
        tmp_path / name for name in ("journals", "subsets", "out")
    )

    assert run("collate", scrape_dir, journals_dir)["copied"] == 2
    (subset,) = run("split", journals_dir, subsets_dir)["subsets"]
    filter_report = run(
        "filter", subset, out_dir, "--min-pages", 2, "--model", f"{__name__}:model"
    )
    assert filter_report["relevant"] == 1
    run("convert", out_dir / "filter_manifest.csv", out_dir, "--ocr", f"{__name__}:ocr")
    run("export", out_dir / "text_manifest.csv", out_dir)
    training_df = spark.read.csv(str(out_dir / "training.csv"), header=True)
    assert collect_rows(training_df) == [(f"file:{subset}/a.pdf", "Text of a")]

    assert run("merge", out_dir / "filter_manifest.csv", out_dir)["upserted"] == 2
    assert run("merge", out_dir / "filter_manifest.csv", out_dir)["upserted"] == 0
    merged_df = current_manifest_table(spark, str(out_dir)).latest()
    assert collect_rows(merged_df, "subset_id", "is_relevant") == [
        (1, False),
        (1, True),
    ]
    options = [
        "--filter-manifest",
        out_dir / "filter_manifest.csv",
        "--ocr",
        f"{__name__}:ocr",
    ]
    assert run("resume", out_dir / "text_manifest.csv", out_dir, *options) == {
        "kept": 1
    }
    assert run("reclean", out_dir / "text_manifest.csv", out_dir) == {
        "written": 1,
        "changed": 0,
    }

    work_list_options = ["--replies", out_dir / "model_replies", "--min-pages", 2]
    assert run("work-list", subset, out_dir, *work_list_options) == {"files": 0}
    assert run("ocr-trial", out_dir / "filter_manifest.csv", tmp_path / "trial") == {
        "written": 1
    }
    assert (
        run("corpus", out_dir / "text_manifest.csv", tmp_path / "corpus", *options[:2])[
            "empty"
        ]
        == 1
    )


def test_inspect_filter_manifests_writes_counts_lookup_and_trial_sample(
    spark, run, tmp_path, output
):
    header = b"pdf_path,page_count,is_relevant,ocr_text\r\n"
    records = b"a,x,True,bad\r\na,3,True,first\r\na,4,False,Standard Error\r\n,,, \r\n"
    input_dir = make_tree(
        tmp_path / "runs [1]", {"1.csv": header + records, "2.csv": b""}
    )
    report = run("inspect", input_dir, output, "--path", "a", "--trial")
    assert (report["files"], report["files_with_path"], report["trial_rows"]) == (
        2,
        1,
        1,
    )

    def read_output(name):
        return [
            row[1:] for row in collect_rows(read_csv(spark, f"{output}/{name}.csv"))
        ]

    assert read_output("files") == [tuple("3122311121"), tuple("0000000000")]
    assert read_output("lookup") == [("true", "2", "first"), ("false", None, None)]
    assert read_output("errors") == [("3", "a", "unexpected_path", "Standard Error")]
    assert read_output("trial/filter_manifest") == [("3", "true", "first")]


def test_inspect_text_manifest_categorizes_errors_in_cleaned_text(
    spark, run, tmp_path, output
):
    header = b"pdf_path,page_count,md_extraction_result,extracted_meaningful_text\n"
    records = b"/r/a,3,Error,fine\n/r/b,3,,Error: gone\n/r/c,3,,Error?\n"
    manifest_path = (
        f"{make_tree(tmp_path / 'in', {'texts.csv': header + records})}/texts.csv"
    )
    options = ["--known-message", "Error: gone", "--expected-root", "/r/"]
    assert run("inspect", manifest_path, output, *options)["error_rows"] == 2
    errors_df = read_csv(spark, f"{output}/errors.csv")
    assert collect_rows(errors_df, "pdf_path", "category") == [
        ("/r/b", "known"),
        ("/r/c", "unknown"),
    ]


def test_filter_without_model_uses_stop_words(run, tmp_path, output):
    input_dir = make_tree(tmp_path / "in", {"a.pdf": make_pdf(*[INDONESIAN_TEXT] * 3)})
    assert run("filter", input_dir, output)["relevant"] == 1


def test_dedupe_removes_identical_files_before_filter(run, tmp_path, output):
    pdf = make_pdf(*[INDONESIAN_TEXT] * 3)
    input_dir = make_tree(
        tmp_path / "in", dict.fromkeys(["a.PDF", "b.pdf", "c.pdf"], pdf)
    )
    assert run("dedupe", input_dir, output) == {
        "distinct": 1,
        "files": 2,
        "pages_saved": 3,
    }
    report = run(
        "filter", input_dir, output, "--work-list", f"{output}/distinct_files.csv"
    )
    assert report["listed"] == report["relevant"] == 1


def test_sample_and_query_commands_read_parquet_tables(run, sample_dir, tmp_path):
    table_path = f"{sample_dir}/collated_files.parquet"
    assert run("sample", table_path, tmp_path / "trial", "--size", 3) == {"files": 3}
    assert run("query", "relevance_counts", sample_dir, tmp_path / "counts") == {
        "rows": 2
    }
