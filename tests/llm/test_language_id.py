import random
from itertools import combinations

import numpy as np
import pytest

from prosemill.llm.language_id import (
    LanguageModel,
    build_codebook,
    identify_language,
    train_language_model,
)
from tests.llm.support import make_documents, make_edge_case_documents, generate_prose
from tests.support import collect_rows

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefgw", "bb": "efghijkl", "cc": "klmnopqé", "dd": "абвгдежз"}


def make_labelled_documents(spark, rng, texts_each, words):
    languages = list(ALPHABETS) * texts_each
    texts = [generate_prose(rng, words, ALPHABETS[language]) for language in languages]
    return make_documents(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_documents(spark, random.Random(9), texts_each=40, words=60)
    )


def predict_languages(docs, model):
    predictions_df = identify_language(docs, model)
    return [
        row[1:]
        for row in collect_rows(predictions_df, "doc_id", "lang_pred", "ambiguous")
    ]


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 16, 100])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codebook = build_codebook(languages)
    assert all(
        2 * (left != right).sum() >= len(left)
        for left, right in combinations(codebook, 2)
    )
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decoding_corrects_any_single_bit_error():
    codebook = build_codebook(4)
    decoder = LanguageModel(tuple("abcd"), np.zeros(0), np.full(codebook.shape, 1 / 7))
    for language, codeword in enumerate(codebook):
        assert set(
            decoder.decode(3 * codeword * (1 - 2 * np.eye(7))).argmax(axis=1)
        ) == {language}


def test_decoding_downweights_bits_that_are_unreliable_for_a_language():
    codebook = build_codebook(4)
    margins = 2 * codebook[:1]
    uniform_weights = np.full(codebook.shape, 1 / 7)
    flipped_bits = np.flatnonzero(codebook[0] != codebook[1])[:3]
    margins[0, flipped_bits] *= -1
    adjusted_weights = uniform_weights.copy()
    adjusted_weights[0], adjusted_weights[0, flipped_bits] = 1 / 4, 0
    decoded = [
        LanguageModel(tuple("abcd"), np.zeros(0), weights).decode(margins)
        for weights in (uniform_weights, adjusted_weights)
    ]
    assert [scores.argmax() for scores in decoded] == [1, 0]


def test_identifies_unseen_short_texts(spark, model):
    predictions_df = identify_language(
        make_labelled_documents(spark, random.Random(10), texts_each=100, words=4),
        model,
    )
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        >= 390
    )


def test_prediction_uses_full_text_and_flags_ambiguity(spark, model):
    rng = random.Random(11)
    mixed_text = f"{generate_prose(rng, 5_000, ALPHABETS['aa'])} {generate_prose(rng, 40_000, ALPHABETS['cc'])}"
    uppercase_text = (
        generate_prose(rng, 20, ALPHABETS["dd"]).upper().replace(" ", "!! ")
    )
    predictions = predict_languages(
        make_documents(spark, [mixed_text, uppercase_text, "漢字"]), model
    )
    assert predictions[:2] == [("cc", False), ("dd", False)] and predictions[2][1]


def test_edge_case_rows_without_letters_are_undetermined(spark, model):
    docs = make_edge_case_documents(spark)
    predictions = collect_rows(
        identify_language(docs, model), "doc_id", "lang_pred", "score", "ambiguous"
    )
    assert [row for row in predictions if "und" in row] == [
        (n, "und", 0, True) for n in (1, 2, 3, 6)
    ]
    assert predictions[3] == predictions[4] and len(predictions) == 8
    assert identify_language(docs.limit(0), model).collect() == []


def test_trains_on_single_language_or_empty_input(spark):
    train_df = make_edge_case_documents(spark)
    test_df = make_documents(spark, ["any words", "42"])
    assert predict_languages(test_df, train_language_model(train_df)) == [
        ("en", False),
        ("und", True),
    ]
    assert (
        predict_languages(test_df, train_language_model(train_df.limit(0)))
        == [("und", True)] * 2
    )
