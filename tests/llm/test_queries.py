"""Full-table query tests, checked against reference SQL, plain Python or held-out labels."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from prosemill.llm import corpus, frames, queries, queries_sql
from tests.llm.support import (
    EDGE_CASE_ROWS,
    plan_of,
    run_corpus_sql,
    split_words,
    write_corpus,
)
from tests.llm.test_packing import reference_chunks
from tests.llm.test_pseudonyms import passes_luhn
from tests.llm.test_secret_scan import base_spans
from tests.support import assert_same_table, collect_rows, read_table_rows

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd"), [*EDGE_CASE_ROWS[:4], EDGE_CASE_ROWS[6]]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["near_duplicates", "quality"],
)
def test_query_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_table(query(spark, data_dir).toArrow(), run_corpus_sql(sql, data_dir))


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.pseudonymized_documents,
        queries.secret_findings,
        queries.quality_rule_ablation,
    ],
    ids=lambda query: query.__name__,
)
def test_native_query_plans_contain_no_python_operators(
    spark, odd_dir, monkeypatch, query
):
    captured_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df, path: captured_dfs.append(df) or original_materialize(df, path),
    )
    captured_dfs.append(query(spark, odd_dir))
    assert not re.search("Python|Arrow|Pandas|RDD", "".join(map(plan_of, captured_dfs)))
    assert captured_dfs[-1].collect()


def test_language_predictions_match_held_out_labels(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    rows = predictions_df.join(
        corpus.read_corpus(spark, sample_dir), "doc_id"
    ).collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0


def test_detects_held_out_toxic_documents(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    labelled_df = scored_df.join(corpus.read_labels(spark, large_sample_dir), "doc_id")
    confusion_matrix = Counter(collect_rows(labelled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_quality_verdicts_match_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    labelled_df = verdicts_df.join(corpus.read_labels(spark, sample_dir), "doc_id")
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.99


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, sample_dir, texts):
    shards_df = queries.document_shards(spark, sample_dir)
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in texts.items()
    ]
    assert collect_rows(shards_df, "doc_id", "size", "text_crc32") == expected
    assert collect_rows(shards_df, "slot", "shard") == [
        divmod(n, 8) for n in range(len(texts))
    ]


def test_pseudonymization_replaces_only_pii(spark, sample_dir, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}"
    )
    with pytest.warns(UserWarning, match=corpus.PSEUDONYM_KEY_CONF):
        pseudonymized_df = queries.pseudonymized_documents(spark, sample_dir)
    for doc_id, text, pii_count in collect_rows(
        pseudonymized_df, "doc_id", "text", "n_pii"
    ):
        values = pii_pattern.findall(texts[doc_id])
        invalid_cards = [
            value for value in values if value.isdigit() and not passes_luhn(value)
        ]
        assert [value for value in values if value in text] == invalid_cards
        assert pii_count == len(values) - len(invalid_cards)
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])


def test_secret_digests_match_reference_implementation(spark, sample_dir, texts):
    def summarize_findings(text):
        spans = base_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized,
        )

    actual = [
        row[:6] for row in collect_rows(queries.secret_findings(spark, sample_dir))
    ]
    assert actual == [
        (doc_id, *summarize_findings(text)) for doc_id, text in texts.items()
    ]


def test_packing_preserves_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, texts
):
    rows = collect_rows(queries.packed_sequences(spark, sample_dir))
    expected_chunks = [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in reference_chunks(texts.items())
    ]
    assert [row[:5] for row in rows] == expected_chunks
    assert len({row[5] for row in rows}) <= 1.01 * sum(row[3] for row in rows) / 2048


def test_source_mix_upsamples_corpus_by_50_percent(spark, sample_dir, texts):
    mix_df = queries.source_mix(spark, sample_dir)
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert dict(collect_rows(mix_df, "doc_id", "size")) == sizes
    source_stats = collect_rows(
        mix_df.groupBy("source", "target").agg(F.sum("taken"), F.max("size"))
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(
        abs(sampled - target) <= max_size / 2
        for _, target, sampled, max_size in source_stats
    )


def test_edit_distance_clusters_group_exact_and_near_duplicates(
    spark, sample_dir, texts
):
    cluster_by_doc = dict(collect_rows(queries.edit_copy_classes(spark, sample_dir)))
    text_cluster_pairs = {
        (texts[doc_id], component) for doc_id, component in cluster_by_doc.items()
    }
    assert (
        len(set(cluster_by_doc.values()))
        < len(text_cluster_pairs)
        == len(set(texts.values()))
    )
