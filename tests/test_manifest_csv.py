"""Tests for raw manifest CSV files. The small inputs are synthetic and deliberately corrupted."""

import csv
import io
import random
import re

import pytest

from prosemill.operators.manifest_records import check_files, parse_records
from prosemill.plans import manifest_store
from prosemill.queries import manifests
from prosemill.sources import csv_chunks
from prosemill.sources.folder_scan import list_folder
from tests.awkward_corpus import generate_text, write_tables
from tests.support import (
    START_TIME,
    make_df,
    make_tree,
    collect_rows,
    sorted_rows,
    read_table_rows,
)

HEADER = ["pdf_path", "page_count", "is_relevant", "ocr_text"]


def records_of(body):
    return [
        record for record in csv.reader(io.StringIO(body or "", newline="")) if record
    ]


def kind_of(record):
    if len(record) != 4:
        return "wrong_width"
    count, verdict = record[1:3]
    is_int = (
        not count
        or re.fullmatch("[+-]?[0-9]+", count)
        and -(2**31) <= int(count) < 2**31
    )
    return (
        "good" if is_int and verdict.lower() in ("", "true", "false") else "wrong_type"
    )


def parse_valid_records(body):
    return [record for record in records_of(body)[1:] if kind_of(record) == "good"]


@pytest.fixture(scope="module")
def corrupted_dir(tmp_path_factory):
    rng = random.Random(9)

    def make_record():
        text = generate_text(rng, [*',"\n\r\\ aé', "\r\n"], 8)
        count = rng.choice(
            ["3", "3", "", "+07", "-2147483648", "2147483648", " 3", "3.0", "٣"]
        )
        verdict = rng.choice(["True", "false", "", "TRUE", "yes", "true\n"])
        fields = [rng.choice(["a", "", text]), count, verdict, text, "x"]
        return fields[: rng.choice([0, 1, 4, 4, 4, 5])]

    def make_body():
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(
            [
                rng.choice([HEADER, HEADER, make_record()]),
                *(make_record() for _ in range(6)),
            ]
        )
        full_body = buffer.getvalue()
        return rng.choice(
            [full_body, full_body[: rng.randint(0, len(full_body))].rstrip("\r")]
        )

    files = [(f"{i}.csv", START_TIME, make_body()) for i in range(1_500)]
    return write_tables(
        tmp_path_factory.mktemp("corrupted"), {"manifest_csv_files": files}
    )


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "corrupted_dir"])
def csv_dir(request):
    return request.getfixturevalue(request.param)


def test_loaded_records_match_stdlib_csv(spark, csv_dir):
    expected = [
        (
            file["path"],
            path or None,
            int(count) if count else None,
            verdict,
            text or None,
        )
        for file in read_table_rows(csv_dir, "manifest_csv_files")
        for path, count, raw_verdict, text in parse_valid_records(file["body"])
        for verdict in [raw_verdict.lower() == "true" if raw_verdict else None]
    ]
    assert collect_rows(manifests.load_manifest_csv(spark, csv_dir)) == sorted_rows(
        expected
    )


def test_file_validation_matches_stdlib_csv(spark, csv_dir):
    def validate_file(file):
        body = file["body"] or ""
        records = records_of(body)
        kinds = list(map(kind_of, records[1:]))
        counts = map(kinds.count, ("good", "wrong_width", "wrong_type"))
        is_complete = body.endswith("\n") and body.count('"') % 2 == 0
        return file["path"], records[:1] == [HEADER], *counts, is_complete

    expected = map(validate_file, read_table_rows(csv_dir, "manifest_csv_files"))
    assert collect_rows(
        manifests.check_manifest_csv_files(spark, csv_dir)
    ) == sorted_rows(expected)


@pytest.mark.parametrize("operator", [parse_records, check_files])
def test_chunked_read_matches_whole_file_read(
    spark, corrupted_dir, tmp_path, monkeypatch, operator
):
    files = read_table_rows(corrupted_dir, "manifest_csv_files")
    folder = make_tree(
        tmp_path, {file["path"]: file["body"].encode() for file in files}
    )
    bodies = [(f"file:{folder}/{file['path']}", file["body"]) for file in files]
    monkeypatch.setattr(csv_chunks, "CHUNK_BYTES", 7)
    expected_df = operator(make_df(spark, bodies, "path string, body string"))
    assert collect_rows(operator(list_folder(spark, folder))) == collect_rows(
        expected_df
    )


def test_load_is_incremental_and_quarantines_bad_records(spark, tmp_path, output):
    header = ",".join(HEADER).encode() + b"\r\n"
    content = header + b'a"b,1,True,x\r\nshort,2\r\n' + header + b"c,,,\r\n"
    folder = make_tree(
        tmp_path / "in", {"1.csv": content, "empty.csv": b"", "notes.txt": content}
    )
    report = manifest_store.load_manifest_csv(spark, folder, output).report
    assert report == {"files": 2, "loaded": 2, "quarantined": 2}

    make_tree(tmp_path / "in", {"2.csv": header + b'd,4,false,"' + b'""y\n' * 100_000})
    second_run = manifest_store.load_manifest_csv(spark, folder, output)
    assert second_run.report == {"files": 1, "loaded": 1, "quarantined": 0}
    assert collect_rows(second_run.rows, "pdf_path") == [('a"b',), ("c",), ("d",)]
    assert collect_rows(manifest_store.read_quarantined_records(spark, output)) == [
        (f"file:{folder}/1.csv", 2, "wrong_width", "short,2"),
        (f"file:{folder}/1.csv", 3, "wrong_type", ",".join(HEADER)),
    ]
