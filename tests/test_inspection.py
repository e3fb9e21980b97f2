"""Test lookups, samples and approximate aggregates against brute-force results or error bounds."""

import hashlib
import math
import posixpath
import random
from collections import Counter, defaultdict
from urllib.parse import unquote

import pytest

from prosemill.queries import files, language, language_sql, manifests
from tests.awkward_corpus import write_tables
from tests.support import START_TIME, collect_rows, run_sql, read_table_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write tables whose cardinality is too high for the sketches to be exact."""
    rng = random.Random(10)

    def make_path(i):
        shared_stem = rng.choices(
            ["hot", "just_in", "too_rare", None], [330, 11, 4, 655]
        )[0]
        return f"/{i}/{shared_stem or i}.pdf"

    def make_manifest_row(i):
        path = rng.choice(
            [None, "", f"/{rng.randrange(90_000)}", f"/{rng.randrange(90_000)}"]
        )
        is_relevant = rng.choice([True, False, None])
        return (
            i,
            i % 3,
            START_TIME,
            path,
            rng.randrange(10**6),
            is_relevant,
            "é" * (i % 90),
        )

    tables = {
        "scraped_files": [
            (make_path(i), None, START_TIME, 0, None) for i in range(120_000)
        ],
        "filter_manifest": list(map(make_manifest_row, range(120_000))),
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def sketch_dir(request):
    return request.getfixturevalue(request.param)


def to_local_path(path):
    return None if path is None else unquote(path.removeprefix("file:"))


def test_clean_file_paths(spark, data_dir):
    expected = [
        (
            row["row_id"],
            path,
            to_local_path(path),
            to_local_path(path) if has_prefix else path,
        )
        for row in read_table_rows(data_dir, "filter_manifest")
        for path, has_prefix in [
            (row["pdf_path"], str(row["pdf_path"]).startswith("file:"))
        ]
    ]
    assert collect_rows(manifests.clean_file_paths(spark, data_dir)) == sorted(expected)


def test_reconcile_manifests(spark, data_dir):
    verdicts_by_path = defaultdict(list)
    results_by_path = defaultdict(list)
    for row in read_table_rows(data_dir, "filter_manifest"):
        verdicts_by_path[to_local_path(row["pdf_path"])].append(
            (row["written_at"], row["row_id"], row["is_relevant"])
        )
    for row in read_table_rows(data_dir, "text_manifest"):
        result = row["md_extraction_result"]
        results_by_path[to_local_path(row["pdf_path"])].append(
            result is not None and result[:5] != "Error"
        )

    def get_state(verdicts, results):
        if not verdicts:
            return "orphan"
        if max(verdicts)[2]:
            return "done" if any(results) else "failed" if results else "missing"
        return "needless" if results else "rejected"

    expected = [
        (
            path,
            len(verdicts_by_path[path]),
            len(results_by_path[path]),
            get_state(verdicts_by_path[path], results_by_path[path]),
        )
        for path in sorted({*verdicts_by_path, *results_by_path} - {None})
    ]
    assert collect_rows(manifests.reconcile_manifests(spark, data_dir)) == expected


def test_preview_rows(spark, data_dir):
    ordered_rows = sorted(
        read_table_rows(data_dir, "filter_manifest"), key=lambda row: row["row_id"]
    )
    columns = ("row_id", "pdf_path", "page_count", "is_relevant")
    expected = [
        (position, *map(row.get, columns), row["ocr_text"] and row["ocr_text"][:6_000])
        for position, row in enumerate(ordered_rows)
    ]
    assert collect_rows(manifests.preview_rows(spark, data_dir)) == expected[:5]
    assert (
        collect_rows(manifests.preview_rows(spark, data_dir, offset=9, count=900))
        == expected[9:]
    )


def test_prompts_wrap_excerpt_in_fixed_prefix_and_suffix(spark, data_dir):
    texts = {
        row["row_id"]: row["ocr_text"]
        for row in read_table_rows(data_dir, "filter_manifest")
    }
    prompts = collect_rows(language.build_language_prompts(spark, data_dir))
    _, longest_excerpt, _, prompt = max(prompts, key=lambda row: len(row[1]))
    prefix, suffix = prompt.split(longest_excerpt)
    assert "Indonesian" in prefix and suffix.index('"reasoning"') < suffix.index(
        '"answer"'
    )
    assert prompts == [
        (row_id, text[:15_000], len(text) > 15_000, prefix + text[:15_000] + suffix)
        for row_id, text in sorted(texts.items())
        if text is not None
    ]


def test_samples_are_distinct_unmodified_rows_matching_the_filter(spark, data_dir):
    def assert_valid_sample(sample_df, size, population):
        rows = collect_rows(sample_df)
        assert len(set(rows)) == len(rows) == size and set(rows) <= set(population)

    error_rows = [
        (row["row_id"], row["pdf_path"], row["extracted_meaningful_text"])
        for row in read_table_rows(data_dir, "text_manifest")
        if "Error" in (row["extracted_meaningful_text"] or "")
    ]
    relevant_rows = [
        (row["row_id"], row["pdf_path"], row["page_count"], True, row["ocr_text"])
        for row in read_table_rows(data_dir, "filter_manifest")
        if row["is_relevant"]
    ]
    pdf_rows = [
        (
            path,
            posixpath.basename(path),
            None if data is None else hashlib.sha256(data).hexdigest(),
        )
        for path, _, _, data in map(
            dict.values, read_table_rows(data_dir, "collated_files")
        )
        if path.endswith(".pdf")
    ]
    assert_valid_sample(manifests.sample_error_rows(spark, data_dir), 10, error_rows)
    assert_valid_sample(
        manifests.sample_relevant_for_ocr(spark, data_dir), 5, relevant_rows
    )
    assert_valid_sample(files.copy_trial_sample(spark, data_dir), 25, pdf_rows)


@pytest.mark.parametrize(
    ("folder", "tolerance"), [("awkward_dir", 1e-12), ("large_sample_dir", 0.1)]
)
def test_estimate_relevant_share(spark, request, folder, tolerance):
    data_dir = request.getfixturevalue(folder)
    total = sum(
        row["path"].endswith(".pdf")
        for row in read_table_rows(data_dir, "collated_files")
    )
    verdicts = run_sql(language_sql.FILTER_MANIFEST, data_dir)[
        "is_relevant"
    ].to_pylist()
    expected = (
        total,
        min(total, 500),
        len(verdicts) / total,
        verdicts.count(True) / total,
    )
    assert collect_rows(language.estimate_relevant_share(spark, data_dir)) == [
        pytest.approx(expected, abs=tolerance)
    ]


def test_approx_distinct_paths(spark, sketch_dir):
    paths_by_scope = defaultdict(list, all=[])
    for row in read_table_rows(sketch_dir, "filter_manifest"):
        for scope in ("all", str(row["subset_id"])):
            paths_by_scope[scope].append(row["pdf_path"])
    assert collect_rows(manifests.approx_distinct_paths(spark, sketch_dir)) == [
        (scope, len(paths), pytest.approx(len(set(paths)), rel=0.05, abs=2))
        for scope, paths in sorted(paths_by_scope.items())
    ]


def test_approx_size_quantiles(spark, sketch_dir):
    groups = defaultdict(list)
    for row in read_table_rows(sketch_dir, "filter_manifest"):
        verdict = str(row["is_relevant"]).lower()
        if row["page_count"] is not None:
            groups[verdict, "page_count"].append(row["page_count"])
        if row["ocr_text"] is not None:
            groups[verdict, "text_chars"].append(len(row["ocr_text"]))
    rows = collect_rows(manifests.approx_size_quantiles(spark, sketch_dir))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(groups) for p in (50, 90, 99)
    ]
    for verdict, measure, percentile, count, estimate in rows:
        values = groups[verdict, measure]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 0.5) / 100 * count - 1
        )


def test_approx_frequent_names(spark, sketch_dir):
    paths = [row["path"] for row in read_table_rows(sketch_dir, "scraped_files")]
    counts = Counter(
        posixpath.basename(path) for path in paths if path.lower().endswith(".pdf")
    )
    total = counts.total()
    rows = collect_rows(files.approx_frequent_names(spark, sketch_dir))
    assert {name for name, _, _ in rows} >= {
        name for name in counts if counts[name] >= total / 100
    }
    for name, estimate, candidate_count in rows:
        assert candidate_count == total and counts[name] >= total / 200
        assert abs(estimate - counts[name]) <= math.ceil(total / 200)
