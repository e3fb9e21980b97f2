"""End-to-end tests for the five-stage corpus pipeline. The card number is synthetic."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from prosemill.llm.packing import assemble_sequences
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.llm.test_packing import reference_chunks
from tests.support import collect_rows

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")

CARD_NUMBER = "4111111111111111"


def run_stages(spark, docs, output_dir):
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        outputs.append(docs := spark.read.parquet(str(output_dir / name)))
    assert all(df.columns == corpus_pipeline.COLUMNS for df in outputs[:-1])
    return outputs


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(25)
    texts = [generate_prose(rng, 60, ("abcdefg", "tuvwxyz")[i % 2]) for i in range(60)]
    texts[0] += f" {CARD_NUMBER}"
    texts += [None, "12 34", texts[2], f"{texts[3]} zzz"]
    rows = [(n, t, "ab"[n % 2], f"s{n % 3}", len(t or "")) for n, t in enumerate(texts)]
    rows[5] = (5, texts[5], None, "s2", len(texts[5]))
    docs = spark.read.parquet(f"{write_corpus(tmp_path, rows)}/documents.parquet")
    filtered_df, deduped_df, pseudonymized_df, mixed_df, packed_df = run_stages(
        spark, docs, tmp_path
    )

    assert collect_rows(filtered_df, "doc_id", "lang") == [
        (n, "ab"[n % 2]) for n in [*range(60), 62, 63]
    ]
    assert ids(deduped_df) == Counter(range(60))
    (changed_row,) = pseudonymized_df.exceptAll(deduped_df).collect()
    assert (
        changed_row.doc_id == 0
        and CARD_NUMBER not in changed_row.text
        and len(changed_row.text) == changed_row.n_chars
    )
    assert Counter(collect_rows(mixed_df, "source")) == {
        ("s0",): 40,
        ("s1",): 17,
        ("s2",): 33,
    }
    assert ids(packed_df) == ids(mixed_df)
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == collect_rows(
        packed_df
    )


def test_packing_stage_preserves_training_sequence_tokens(spark):
    rng = random.Random(26)
    texts = [generate_prose(rng, num_words) for num_words in (5, 300, 1_500)]
    packed_df = corpus_pipeline.pack_sequences(spark, make_documents(spark, texts), "")
    chunks = collect_rows(
        packed_df, "doc_id", "piece", "ids", "ids_crc32", "sequence_id", "offset"
    )
    expected_chunks = reference_chunks(enumerate(texts))
    assert [row[:4] for row in chunks] == [
        (*row[:2], row[4], zlib.crc32(row[4])) for row in expected_chunks
    ]

    sequences = {}
    for _, _, token_ids, _, sequence_id, _ in sorted(chunks, key=lambda row: row[4:]):
        sequences[sequence_id] = sequences.get(sequence_id, b"") + token_ids
    assert (
        dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    filtered_df, deduped_df, *_, packed_df = run_stages(
        spark, make_edge_case_documents(spark), tmp_path
    )
    assert ids(filtered_df) == {4: 2, 5: 1, None: 1} and ids(deduped_df) == {
        4: 1,
        5: 1,
        None: 1,
    }
    assert set(ids(packed_df)) == {4, 5, None}


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.drop_near_duplicates, {1, 2, 3, 4, 5, 6, None}),
        (corpus_pipeline.hide_personal_data, {1, 2, 3, 4, 5, 6, None}),
        (corpus_pipeline.mix_sources, {4, 5, 6, None}),
        (corpus_pipeline.pack_sequences, {1, 2, 3, 4, 5, 6, None}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_downstream_stage_handles_edge_case_rows_in_isolation(spark, stage, expected):
    assert set(ids(stage(spark, make_edge_case_documents(spark), ""))) == expected


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, ["some words", "42", None])
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == {0: 1}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
