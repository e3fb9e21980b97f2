"""Tests for CSV manifest ingestion. The files are synthetic, and some are deliberately truncated."""

import os

import pytest

from prosemill.plans import conversion, exports, manifest_store
from prosemill.queries.recorded import build_replay_ocr
from prosemill.schemas import (
    FILTER_MANIFEST_CSV_SCHEMA,
    TEXT_MANIFEST_CSV_SCHEMA,
    column_names,
)
from prosemill.sources import csv_chunks
from prosemill.sources.manifests import (
    get_bad_record_table,
    open_manifest,
    read_work_list,
)
from tests.support import make_timestamp, make_tree, collect_rows

FILTER_HEADER = b"pdf_path,page_count,is_relevant,ocr_text\r\n"
TEXT_HEADER = b"pdf_path,page_count,md_extraction_result,extracted_meaningful_text\r\n"


@pytest.fixture
def write(tmp_path):
    def write_file(name, content, days=0):
        path = f"{make_tree(tmp_path / 'run [1]', {name: content})}/{name}"
        os.utime(path, (make_timestamp(days=days).timestamp(),) * 2)
        return path

    return write_file


def test_crlf_csv_preserves_newlines_in_quoted_fields(spark, write, output):
    body = b'a,3,True,"x\n""y""\r\nz\\"\r\nb,,False,\r\nc,4,true,"no last line end"'
    path = write(
        "m.csv", "\N{ZERO WIDTH NO-BREAK SPACE}".encode() + FILTER_HEADER + body
    )
    manifest = open_manifest(spark, path, FILTER_MANIFEST_CSV_SCHEMA, output)
    assert collect_rows(
        manifest.rows, *column_names(FILTER_MANIFEST_CSV_SCHEMA), "written_at"
    ) == [
        ("a", 3, True, 'x\n"y"\r\nz\\', make_timestamp()),
        ("b", None, False, None, make_timestamp()),
        ("c", 4, True, "no last line end", make_timestamp()),
    ]
    with pytest.raises(ValueError, match="header"):
        open_manifest(spark, path, TEXT_MANIFEST_CSV_SCHEMA, output)
    with pytest.raises(FileNotFoundError):
        open_manifest(spark, f"{path}.missing", FILTER_MANIFEST_CSV_SCHEMA, output)


def test_truncated_records_and_repeated_headers_are_not_upserted(spark, write, output):
    valid_path = write(
        "old.csv", FILTER_HEADER + b"/a.pdf,5,False,first\r\n/a.pdf,5,True,whole\r\n"
    )
    manifest_store.merge_filter_manifests(spark, valid_path, output)
    bad_records = [
        b"/a.pdf,5,Tr",
        b"/a.pdf,5,True,who",
        b'/a.pdf,5,True,"who\r\n',
        FILTER_HEADER,
    ]
    file_contents = [
        *(FILTER_HEADER + record for record in bad_records),
        FILTER_HEADER[:12],
        b"",
    ]
    for i, content in enumerate(file_contents):
        malformed_dir = os.path.dirname(write(f"new/{i}.csv", content, days=1))

    for _ in range(2):
        result = manifest_store.merge_filter_manifests(spark, malformed_dir, output)
        assert result.report == {"upserted": 0, "quarantined": 4}
    merged_rows = collect_rows(result.rows, "pdf_path", "is_relevant", "ocr_text")
    assert merged_rows == [("/a.pdf", True, "whole")]
    reasons = [
        row[2] for row in collect_rows(get_bad_record_table(spark, output).read())
    ]
    assert reasons == ["cut_off", "cut_off", "cut_off", "wrong_type"]


@pytest.mark.parametrize("job", ["convert", "resume", "reclean", "export"])
def test_every_job_quarantines_malformed_records(spark, empty_dir, write, output, job):
    filter_path = write(
        "f.csv", FILTER_HEADER + b'"a\r\nb",3,True,x\r\n' + FILTER_HEADER + b"c,3,Tr"
    )
    text_path = write(
        "t.csv", TEXT_HEADER + b'"a\r\nb",3,md,x\r\n' + TEXT_HEADER + b'c,3,md,"x'
    )
    ocr = build_replay_ocr(spark, empty_dir)
    result = {
        "convert": lambda: conversion.build_text_manifest(
            spark, filter_path, output, ocr
        ),
        "resume": lambda: conversion.resume_text_manifest(
            spark, text_path, filter_path, output, ocr
        ),
        "reclean": lambda: conversion.reclean_text_manifest(spark, text_path, output),
        "export": lambda: exports.export_training_text(spark, text_path, output),
    }[job]()
    assert collect_rows(result.rows, "pdf_path") == [("a\r\nb",)]
    assert result.report["quarantined"] == (4 if job == "resume" else 2)


def test_unclosed_quote_drops_bounded_number_of_records(
    spark, write, output, monkeypatch
):
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 50)
    monkeypatch.setattr(csv_chunks, "LONGEST_RECORD_BYTES", 100)
    path = write(
        "m.csv", FILTER_HEADER + b'a,3,True,"open\r\n' + b"b,3,True,x\r\n" * 100
    )
    manifest = open_manifest(spark, path, FILTER_MANIFEST_CSV_SCHEMA, output)
    assert manifest.bad_records in (1, 2)
    assert 80 < manifest.rows.filter("pdf_path = 'b'").count() < 100


def test_work_list_requires_pdf_path_and_ignores_extra_columns(spark, write):
    work_list_df = read_work_list(
        spark, write("w.csv", b'why,pdf_path\r\nx,"a,1.pdf"\r\ny,b.pdf')
    )
    assert collect_rows(work_list_df) == [("a,1.pdf",), ("b.pdf",)]
    with pytest.raises(ValueError, match="no pdf_path column"):
        read_work_list(spark, write("other.csv", b"path\na.pdf\n"))
