"""Tokenize documents and split the token ids into chunks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from prosemill.llm.batches import (
    EncodedWords,
    chunk_by_size,
    lengths_to_offsets,
    concat_ranges,
    to_blobs,
)
from prosemill.llm.expressions import text_or_empty

TOKEN_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Encoding uses many times the input size in memory, and the ids return to the JVM as one batch.
_CHUNK_BYTES = 2 << 20
_REMEMBERED_BYTES = 32 << 20
_WORD_BATCH_SIZE = 256
_PLAIN_WORD_PATTERN = "^[a-z]{1,52}$"
# A tokenizer is treated as ignoring whitespace if this text encodes the same whole or word by word.
_WHITESPACE_PROBE_TEXT = (
    "One  two,\tit's\n\n3 45.\r\n(É) \x0b\x0c- - a 's e \u0301 漢 字 "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return os.path.join(folder, name)


class _Encoder:
    """Encodes texts, caching token ids per distinct word if the tokenizer ignores whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = partial(self._tokenizer.encode, add_special_tokens=False)
        word_encoding = self._encode(
            _WHITESPACE_PROBE_TEXT.split(), is_pretokenized=True
        )
        self._ignores_space = (
            word_encoding.ids == self._encode(_WHITESPACE_PROBE_TEXT).ids
        )
        self._plain_is_ready = self._leaves_plain_words_alone()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        if not self._ignores_space:
            ids_per_text = [
                np.array(self._encode(text).ids, np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = EncodedWords.split(texts)
        ids_per_word = self._ids_of(words.vocabulary.cast(pa.string())).take(
            words.tokens
        )
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[words.offsets],
        )

    def _leaves_plain_words_alone(self) -> bool:
        """Return whether a-z words can skip preprocessing, which dominates the encoding cost."""
        tokenizer = self._tokenizer
        word = ascii_lowercase * 2
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if tokenizer.pre_tokenizer
            else []
        )
        added_tokens = (
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_plain_token = any(
            re.match(_PLAIN_WORD_PATTERN, content) for content in added_tokens
        )
        return [piece for piece, _ in pieces] == [word] and not has_plain_token

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        # Build the hash table on the smaller side (this vocabulary) and probe with cached words.
        vocab_indices = (
            pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(vocabulary.take(misses), _PLAIN_WORD_PATTERN)
        )
        is_fast_path = is_plain & self._plain_is_ready
        misses = np.concatenate((misses[is_fast_path], misses[~is_fast_path]))
        num_fast_path = int(is_fast_path.sum())
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))

        new_words = vocabulary.take(misses)
        fast_path_ids = map(
            self._by_model, _iter_word_batches(new_words[:num_fast_path])
        )
        slow_path_ids = map(
            self._by_all_steps, _iter_word_batches(new_words[num_fast_path:])
        )
        ids = pa.concat_arrays([self._known_ids, *fast_path_ids, *slow_path_ids])
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)

    def _by_model(self, words: list[str]) -> pa.Array:
        tokens = list(map(self._tokenizer.model.tokenize, words))
        ids = np.array([token.id for token in chain.from_iterable(tokens)], np.uint32)
        return pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, tokens))), ids)

    def _by_all_steps(self, words: list[str]) -> pa.Array:
        encoding = self._encode(words, is_pretokenized=True)
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        yield words[start : start + _WORD_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        ).tolist()


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, longest: int, end_id: int
):
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // longest)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[doc_indices] - chunk_indices * longest, longest
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": chunk_indices.astype(np.int32),
        "start": chunk_indices * longest,
        "length": chunk_lengths,
        "ids": to_blobs(ids, lengths_to_offsets(chunk_lengths)),
    }
    return pa.record_batch(columns)


def _tokenize_batches(
    shared: Broadcast, longest: int, end_id: int, batches: Iterator[pa.RecordBatch]
):
    # Python workers keep broadcast values between tasks, so the encoder's word cache is reused.
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = _Encoder(state["definition"])
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            ids, offsets = state["encoder"](batch["text"][row_slice])
            yield _split_token_ids(
                batch["doc_id"][row_slice], ids, offsets, longest, end_id
            )


def tokenize(
    docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 0
) -> DataFrame:
    """Encode each text, append ``end_id``, and split the result into chunks of ``longest`` ids.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. It is broadcast, so executors need no
    local copy. Each chunk has a ``doc_id``, a chunk index ``piece``, a ``start`` offset in the
    document, a ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text produces one chunk containing only ``end_id``. Only a document's last chunk
    can be shorter than ``longest``. Duplicate rows and rows with a null id each produce their own
    chunks, and empty input produces empty output. Other columns are ignored, regardless of their
    names.
    """
    if longest < 1:
        raise ValueError("a piece must hold at least one id")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty()).toDF(
        "doc_id", "text"
    )
    return texts_df.mapInArrow(
        partial(_tokenize_batches, broadcast_state, longest, end_id), TOKEN_CHUNK_SCHEMA
    )
