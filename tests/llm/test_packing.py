import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from prosemill.llm import tokenizing
from prosemill.llm.corpus import TOKENIZER_FILE
from prosemill.llm.packing import assemble_sequences, pack, plan_runs
from prosemill.llm.tokenizing import tokenize, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import make_df, collect_rows, sorted_rows


def reference_bin_packing(lengths, capacity):
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if best_fit := next(
            (length for length in large_lengths if bins[-1][0] + length <= capacity),
            None,
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [bin_ for bin_ in bins if sum(bin_) + length <= capacity]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def reference_chunks(rows, tokenizer_name=TOKENIZER_FILE, longest=2048):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), longest)):
            chunk = token_ids[start : start + longest]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return sorted_rows(chunks)


@pytest.mark.parametrize("capacity", [1, 2, 9, 32, 100])
def test_histogram_plan_matches_reference_bin_packing(capacity):
    rng = random.Random(capacity)
    for _ in range(60):
        length_pool = rng.choices(range(1, capacity + 1), k=rng.choice([2, 6, 40]))
        lengths = rng.choices(length_pool, k=rng.randint(0, 120))
        bins = defaultdict(list)
        runs = plan_runs([lengths.count(length) for length in range(capacity + 1)])
        for run in sorted(runs, key=lambda run: run.offset):
            for index in range(run.pieces):
                bins[run.first_sequence + index // run.per_sequence].append(run.length)
        assert bins == dict(enumerate(reference_bin_packing(lengths, capacity)))


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = [0, *(10**11 // (length + 40) for length in range(2048))]
    runs = plan_runs(histogram)
    assert sum(run.pieces for run in runs) == sum(histogram) and len(runs) < 20_000


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 2_000)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(7)
    fragments = [
        *"  \n\t\x0b\x1c\xa0\0'.1İΣé́漢📄",
        "s",
        "Word",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1_000)
    ]
    chunks_df = tokenize(
        make_documents(spark, texts), resolve_tokenizer_path(name), longest=16
    )
    assert collect_rows(chunks_df) == reference_chunks(
        enumerate(texts), name, longest=16
    )


def test_large_input_batch_is_tokenized_in_bounded_batches():
    definition = Path(resolve_tokenizer_path(TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    fake_broadcast = SimpleNamespace(value={"definition": definition})
    input_batch = pa.record_batch({"doc_id": range(600), "text": ["a " * 5_000] * 600})
    output_batches = list(
        tokenizing._tokenize_batches(fake_broadcast, 2048, 0, iter([input_batch]))
    )
    assert (
        sum(sum(batch["length"].to_pylist()) for batch in output_batches) == 600 * 5_001
    )
    assert max(batch.nbytes for batch in output_batches) < 5_000_000


def test_sequences_match_reference_packing_with_each_chunk_at_its_offset(spark):
    rng = random.Random(8)
    texts = [generate_prose(rng, rng.randint(0, 40)) for _ in range(400)] + [
        "a hot text"
    ] * 200
    chunks_df = tokenize(
        make_documents(spark, texts), resolve_tokenizer_path(TOKENIZER_FILE), longest=64
    )
    packed_df = pack(chunks_df, capacity=64)
    sequences = sorted(assemble_sequences(packed_df).collect())
    packed_chunks = packed_df.collect()
    assert [row.lengths for row in sequences] == reference_bin_packing(
        [chunk.length for chunk in packed_chunks], 64
    )
    for chunk in packed_chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    assert collect_rows(pack(chunks_df.repartition(5), capacity=64)) == collect_rows(
        packed_df
    )


def test_edge_case_rows_get_unique_sequence_positions(spark):
    docs = make_edge_case_documents(spark)
    chunks_df = tokenize(docs, resolve_tokenizer_path(TOKENIZER_FILE))
    packed_df = pack(chunks_df.selectExpr("*", "'x' AS _cell", "'x' AS offset"))
    assert collect_rows(packed_df, *chunks_df.columns) == reference_chunks(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert (
        packed_df.select("sequence_id", "offset").distinct().count()
        == packed_df.count()
    )
    assert (
        pack(tokenize(docs.limit(0), resolve_tokenizer_path(TOKENIZER_FILE))).count()
        == 0
    )


def test_pack_rejects_chunks_with_oversized_or_null_length(spark):
    chunks_df = make_df(
        spark, [(1, 0, 9), (2, 0, None), (3, 0, 8)], "doc_id int, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack(chunks_df, capacity=8)
