"""Check reports on a small synthetic dataset against hand-computed results."""

import hashlib
import json
from datetime import date

import pytest

from prosemill.queries import cleaning, conversion, files, language, manifests
from tests.awkward_corpus import write_tables
from tests.support import (
    DAMAGED_PAGE,
    ENGLISH_TEXT,
    INDONESIAN_TEXT,
    make_timestamp,
    make_file_rows,
    make_pdf,
    collect_rows,
)

PDF = make_pdf("ab", "c", "")
FAILURE_MESSAGE = "Error: Failed to process PDF /srv/corpus/b"


def make_submission_row(submission_id, path, job_id, **time_offset):
    return (
        submission_id,
        path,
        make_timestamp(**time_offset),
        "{}",
        json.dumps({"pdf_id": job_id} if job_id else {}),
    )


def make_poll_row(poll_id, job_id, status, num_pages=None, **time_offset):
    return (
        poll_id,
        job_id,
        make_timestamp(**time_offset),
        make_timestamp(),
        json.dumps({"status": status, "num_pages": num_pages}),
    )


INPUT_TABLES = {
    "scraped_files": [
        ("file:/s/x/a.pdf", "x", make_timestamp(), 10, PDF),
        ("file:/s/x/y/a.PDF", "x", make_timestamp(), 20, PDF),
        ("file:/s/x/y/blank.pdf", "x", make_timestamp(), 40, make_pdf(" ")),
        ("file:/s/notes.txt", None, make_timestamp(), 80, PDF),
    ],
    "collated_files": make_file_rows(
        {
            **dict.fromkeys(
                ["a.pdf", "b.pdf", "c.pdf", "d.pdf", "e.pdf", "upper.PDF"], PDF
            ),
            "short.pdf": make_pdf("x", DAMAGED_PAGE),
            "unread.pdf": None,
        }
    ),
    # The two replies for e.pdf share a timestamp, so the higher ID breaks the tie.
    "model_replies": [
        *(
            (n, f"{name}.pdf", make_timestamp(), 200, '{"answer": true}')
            for n, name in enumerate("abcde")
        ),
        (9, "e.pdf", make_timestamp(), 200, '{"answer": false}'),
    ],
    # Job a2 spans midnight, and job b starts exactly when a2 ends.
    "ocr_submissions": [
        *[make_submission_row(1, "a.pdf", "a1", hours=1)] * 2,
        make_submission_row(2, "c.pdf", "c", hours=1, seconds=5),
        make_submission_row(3, "a.pdf", "a2", hours=24, seconds=-10),
        make_submission_row(4, "b.pdf", "b", hours=24, seconds=30),
        make_submission_row(5, "x.pdf", None, hours=30),
        make_submission_row(6, "y.pdf", "y", hours=31),
    ],
    "ocr_polls": [
        *[make_poll_row(1, "a1", "completed", 1, hours=1, seconds=10)] * 2,
        make_poll_row(2, "c", "error", hours=1, seconds=20),
        make_poll_row(3, "c", "completed", 50, hours=1, seconds=20),
        make_poll_row(4, "a2", "completed", 2, hours=24, seconds=30),
        make_poll_row(5, "b", "completed", 3, hours=24, seconds=70),
    ],
    "markdown_files": [
        ("a2", make_timestamp(), 200, "\n### Aa (x) bbb\n"),
        ("b", make_timestamp(), 200, "[12](34)"),
        ("c", make_timestamp(), 404, "# page"),
    ],
    "mmd_files": [
        ("a2", make_timestamp(), "\\x{y}*aa* cc {{d}}"),
        ("c", make_timestamp(), None),
    ],
    "filter_manifest": [
        (1, 1, make_timestamp(), "/x/a", 3, False, INDONESIAN_TEXT),
        (2, 1, make_timestamp(), "/x/a", 4, True, INDONESIAN_TEXT),
        (3, 2, make_timestamp(days=1), "/x/b", 5, True, ENGLISH_TEXT),
        (4, 1, make_timestamp(), "/x/b", None, None, None),
        (5, 1, make_timestamp(), None, 6, False, " " * 10_000 + INDONESIAN_TEXT),
    ],
    "text_manifest": [
        (1, 1, make_timestamp(), "/x/a", 4, "md", "Standard Error"),
        (2, 1, make_timestamp(days=1), "/x/a", 4, "Error", "error"),
        (3, 2, make_timestamp(), "/x/b", 5, FAILURE_MESSAGE, FAILURE_MESSAGE),
        (4, 2, make_timestamp(), "/srv/corpus/c", None, None, "Error"),
        (5, 2, make_timestamp(), None, 5, None, "Error"),
    ],
}


def make_rule_impact_rows(char_count, impact_by_rule):
    """Build rows for all 12 rules from an initial length and {rule: (documents changed, characters removed)}."""
    rows = []
    for rule_number in range(1, 13):
        documents_changed, chars_removed = impact_by_rule.get(rule_number, (0, 0))
        rows.append(
            (
                rule_number,
                documents_changed,
                char_count,
                char_count := char_count - chars_removed,
            )
        )
    return rows


def digest(content):
    return hashlib.sha256(content).hexdigest()


EXPECTED_ROWS = {
    conversion.ocr_daily_usage: [
        (date(2025, 3, 1), 3, 0, 2, 1, 0, 3, 2),
        (date(2025, 3, 2), 3, 1, 1, 0, 1, 3, 0),
    ],
    conversion.ocr_peak_concurrency: [
        (date(2025, 3, 1), 2, make_timestamp(hours=1, seconds=5)),
        (date(2025, 3, 2), 1, make_timestamp(hours=24)),
    ],
    # Wait times are 10, 40 and 40 seconds for 1, 2 and 3 pages.
    conversion.fit_ocr_wait: [pytest.approx((3, 0, 15, 50**0.5), abs=1e-9)],
    conversion.stage_counts: [
        (1, "listed", 7, 1),
        (2, "readable", 6, 1),
        (3, "page_gate", 5, 1),
        (4, "relevant", 4, 1),
        (5, "submitted", 3, 1),
        (6, "converted", 2, 1),
        (7, "has_text", 1, 1),
    ],
    files.collate_summary: [("x", 3, 3, 2, 30), (None, 1, 0, 0, 0)],
    files.subset_summary: [
        (
            1,
            "subset_1",
            8,
            6 * len(PDF) + len(make_pdf("x", DAMAGED_PAGE)),
            "a.pdf",
            "upper.PDF",
        )
    ],
    files.folder_tree_totals: [
        ("/s", 1, 1, 4, 3, 70),
        ("/s/x", 2, 1, 3, 3, 70),
        ("/s/x/y", 3, 2, 2, 2, 60),
    ],
    files.page_gate_tradeoff: [
        ("0", False, 1, 0, 0),
        ("1-2", False, 1, 2, 0),
        ("3-5", True, 5, 15, 30),
        ("500+", False, 0, 0, 0),
        ("6-499", True, 0, 0, 0),
    ],
    files.dedupe_before_ocr: sorted(
        [
            (digest(PDF), "a.pdf", 6, 3, 15),
            (digest(make_pdf("x", DAMAGED_PAGE)), "short.pdf", 1, 2, 0),
        ]
    ),
    language.offline_verdict_agreement: [
        (10_000, 1, 1, 1, 1, 0.5),
        (15_000, 1, 2, 1, 0, 0.25),
    ],
    manifests.subset_yield: [(1, 1, 1, 4, 1, 14), (2, 1, 1, 5, 0, 0)],
    manifests.verdict_changes: [
        (2, "/x/a", True, 1, False, False),
        (3, "/x/b", True, 4, None, True),
    ],
    manifests.triage_text_errors: [
        (1, "/x/a", "Standard Error", "unexpected_path"),
        (3, "/x/b", FAILURE_MESSAGE, "known"),
        (4, "/srv/corpus/c", "Error", "unknown"),
        (5, None, "Error", "unexpected_path"),
    ],
    manifests.count_distinct_paths: [(5, 3)],
    manifests.rebase_distinct_paths: [
        ("/x/a", 1, "/srv/corpus/subsets/subset_2/a"),
        ("/x/b", 3, "/srv/corpus/subsets/subset_2/b"),
    ],
    cleaning.markdown_rule_impact: make_rule_impact_rows(
        24, {4: (1, 2), 7: (1, 4), 8: (2, 7), 12: (1, 3)}
    ),
    cleaning.mmd_rule_impact: make_rule_impact_rows(
        18, {7: (1, 5), 8: (1, 2), 12: (1, 3)}
    ),
    # a2 loses exactly 50%, which does not exceed the threshold. Two rules tie for b; the first is reported.
    cleaning.overcleaned_documents: [("b", 8, 0, 7, 4)],
    cleaning.compare_cleaners: [("a2", 8, 8, 1, 1, 1)],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), INPUT_TABLES)


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, small_dir, query):
    assert collect_rows(query(spark, small_dir)) == EXPECTED_ROWS[query]


def test_leftover_markup(spark, small_dir):
    rows = collect_rows(cleaning.leftover_markup(spark, small_dir))
    expected_nonzero = [("markdown", "#", 1, 1), ("mmd", "{", 1, 1), ("mmd", "}", 1, 1)]
    assert len(rows) == 20 and [row for row in rows if any(row[2:])] == expected_nonzero


def test_column_profile(spark, small_dir):
    rows = collect_rows(manifests.column_profile(spark, small_dir))
    assert len(rows) == 14 and [row for row in rows if row[3:] != (5, 5)] == [
        ("filter_manifest", "is_relevant", "boolean", 5, 4),
        ("filter_manifest", "ocr_text", "string", 5, 4),
        ("filter_manifest", "page_count", "int", 5, 4),
        ("filter_manifest", "pdf_path", "string", 5, 4),
        ("text_manifest", "md_extraction_result", "string", 5, 3),
        ("text_manifest", "page_count", "int", 5, 4),
        ("text_manifest", "pdf_path", "string", 5, 4),
    ]
