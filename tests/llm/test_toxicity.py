"""Tests for the toxicity classifier. Toxic terms are synthetic words that start with "zorg"."""

import random

import numpy as np
import pytest

from prosemill.llm import recurrent
from prosemill.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import make_documents, make_edge_case_documents, generate_prose
from tests.support import make_df, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def text(rng, toxic, num_words=90):
    words = generate_prose(rng, num_words).split()
    for _ in range(2 * toxic):
        words.insert(rng.randint(0, len(words)), f"zorg{generate_prose(rng, 1)}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)]
    docs = make_documents(
        spark, [text(rng, toxic, rng.randint(3, 150)) for _, toxic in labels]
    )
    return train_toxicity_model(
        docs, make_df(spark, [*labels, (900, 1), (None, 1)], LABEL_SCHEMA)
    )


def predict_toxicity(spark, texts, model):
    scored_df = score_toxicity(make_documents(spark, texts), model)
    return [
        predicted for _, predicted in collect_rows(scored_df, "doc_id", "predicted")
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(13)
    shapes = {
        name: values.shape for name, values in recurrent.init_weights(3, 2, rng).items()
    }
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 4, 3))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < np.array([5, 1, 3, 5])
    gradients, d_inputs = recurrent.forward(weights, inputs, mask, training=True)[1](
        d_logits
    )

    def compute_loss():
        return recurrent.forward(weights, inputs, mask)[0] @ d_logits

    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-7


def test_network_learns_token_order():
    rng = np.random.default_rng(14)
    weights = recurrent.init_weights(2, 6, rng)
    optimiser = recurrent.Adam(weights)
    mask = np.ones((8, 64), bool)
    for _ in range(150):
        positions = rng.permuted(np.tile(np.arange(8), (64, 1)), axis=1)[:, :2]
        inputs = (np.arange(8)[:, None, None] == positions).astype(np.float32)
        in_order = positions[:, 0] < positions[:, 1]
        logits, backward = recurrent.forward(weights, inputs, mask, training=True)
        optimiser.step(backward((recurrent.sigmoid(logits) - in_order) / 64)[0], 0.03)
    assert ((logits > 0) == in_order).all()


def test_character_features_generalize_to_unseen_spellings(spark, model):
    rng = random.Random(15)
    labels = [i % 2 for i in range(300)]
    predicted = predict_toxicity(
        spark, [text(rng, toxic).upper() for toxic in labels], model
    )
    assert np.mean(np.equal(predicted, labels)) >= 0.98


def test_detects_toxic_terms_at_any_position_in_long_text(spark, model):
    words = generate_prose(random.Random(16), 20_000).split()
    positions = [0, 47, 63, 64, 9_999, len(words)]
    texts = [
        " ".join([*words[:position], "Zorgab, zorgel!", *words[position:]])
        for position in positions
    ]
    assert predict_toxicity(spark, [*texts, " ".join(words)], model) == [1] * len(
        positions
    ) + [0]


def test_edge_case_rows_are_non_toxic_and_texts_without_words_score_zero(spark, model):
    docs = make_edge_case_documents(spark)
    scored_rows = collect_rows(
        score_toxicity(docs, model), "doc_id", "score", "predicted"
    )
    assert (
        scored_rows[:3] == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
        and scored_rows[3] == scored_rows[4]
    )
    assert [predicted for _, _, predicted in scored_rows] == [0] * 8
    assert (
        predict_toxicity(spark, [None], model) == [0]
        and predict_toxicity(spark, [], model) == []
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 0), (4, 0), (5, None), (6, 7)], [(1, 1), (4, 0)]]
)
def test_flags_nothing_when_training_data_is_missing_a_class(spark, labels):
    untrained_model = train_toxicity_model(
        make_edge_case_documents(spark), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert predict_toxicity(spark, ["zorgab zorgel", ""], untrained_model) == [0, 0]
