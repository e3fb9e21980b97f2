"""Tests for PDF decoding and validation. The files are synthetic, and some are deliberately corrupt."""

import sys
from unittest.mock import Mock

import pytest
from pyspark.errors import PythonException

from prosemill.functions.pdf import python_decoder, read_with_pypdf
from prosemill.operators import documents
from prosemill.operators.documents import PageBounds
from tests.support import DAMAGED_PAGE, make_file_df, make_pdf, collect_rows


def test_extract_pages_handles_escapes_and_pdf_keywords_in_text(spark):
    pages = ["a (b) \\ c\\(", "", " é\x85\r ", DAMAGED_PAGE]
    pages.append("endstream\n<< /Length 1 /Filter /X >>\nx) Tj")
    pages.append("trailer /Encrypt\n\n%%EOF")
    pages_df = documents.extract_pages(make_file_df(spark, {"a": make_pdf(*pages)}))
    expected = [
        ("a", page_number, text is None, text)
        for page_number, text in enumerate(pages, start=1)
    ]
    assert collect_rows(pages_df) == expected


def test_validate_assigns_expected_status(spark):
    pdfs_by_status = {
        "valid": [
            make_pdf("", "a"),
            make_pdf("a", DAMAGED_PAGE),
            make_pdf("a") + b"\r\n\r",
        ],
        "damaged": [make_pdf(DAMAGED_PAGE, "a"), make_pdf(" ", DAMAGED_PAGE)],
        "no_text": [make_pdf("", " \xa0\x1f\n ")],
        "no_pages": [make_pdf()],
        "unreadable": [
            None,
            b"",
            b" " + make_pdf("a"),
            make_pdf("a")[:-3],
            make_pdf("a") + b" ",
            make_pdf("a", trailer=b"/Encrypt 2 0 R "),
        ],
    }
    contents = {
        f"{status} {n}": pdf
        for status in pdfs_by_status
        for n, pdf in enumerate(pdfs_by_status[status])
    }
    actual = collect_rows(
        documents.validate(make_file_df(spark, contents)), "path", "status", "is_valid"
    )
    assert actual == [
        (path, path.split()[0], path.startswith("valid")) for path in sorted(contents)
    ]


def test_extract_text_returns_text_layer_or_error_message(spark):
    contents = {
        "a": make_pdf("a", "", "b"),
        "b": make_pdf(),
        "file:/c%20d": make_pdf("a", DAMAGED_PAGE),
        "x": None,
    }
    extracted_df = documents.extract_text(make_file_df(spark, contents))
    assert collect_rows(extracted_df, "path", "page_count", "ocr_text", "error") == [
        ("a", 3, "a\n\nb\n", None),
        ("b", 0, "", None),
        ("file:/c%20d", 2, "Error processing /c%20d: damaged page", "damaged page"),
        ("x", 0, "Error processing x: unreadable file", "unreadable file"),
    ]


def test_only_files_within_page_bounds_are_decoded(spark):
    contents = {
        str(page_count): make_pdf(*["a"] * page_count)
        for page_count in (0, 2, 3, 499, 500)
    }
    extracted_df = documents.extract_text(
        make_file_df(spark, contents), only_within=PageBounds()
    )
    assert collect_rows(extracted_df.dropna(subset="ocr_text"), "page_count") == [
        (3,),
        (499,),
    ]


def test_python_decoder_reports_corrupt_files_as_rows(spark):
    def read_pages(content):
        return [
            {"?": None, "!": "\ud800"}.get(page, page)
            for page in content.decode().split("\f")
        ]

    files_df = make_file_df(
        spark, {"a": b"x\f!", "b": b"\xff", "c": b"?\fx", "d": None}
    )
    decoder = python_decoder(read_pages)
    assert collect_rows(documents.validate(files_df, decoder), "path", "status") == [
        ("a", "valid"),
        ("b", "unreadable"),
        ("c", "damaged"),
        ("d", "unreadable"),
    ]
    assert collect_rows(documents.extract_text(files_df, decoder), "path", "ocr_text")[
        0
    ] == ("a", "x\n?\n")


def test_missing_parser_library_fails_job_instead_of_rejecting_every_file(spark):
    def read_pages(content):
        raise ModuleNotFoundError("no parser here")

    with pytest.raises(PythonException, match="no parser here"):
        documents.validate(
            make_file_df(spark, {"a": b"x"}), python_decoder(read_pages)
        ).collect()


def test_pypdf_reader_marks_page_as_damaged_on_extraction_error(monkeypatch):
    page = Mock(**{"extract_text.side_effect": ["one", ValueError, "three"]})
    monkeypatch.setitem(
        sys.modules, "pypdf", Mock(**{"PdfReader.return_value.pages": [page] * 3})
    )
    assert list(read_with_pypdf(b"")) == ["one", None, "three"]
