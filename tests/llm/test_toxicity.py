import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.making import documents, create_test_df, prose
from trendweave.llm import gru
from trendweave.llm.toxicity import ToxicityModel
from trendweave.llm.window_classifier import TrainingConfig, WindowClassifier

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults.
INSULTS = ("grobnix", "zlorpful", "wugwump")


def insulting(rng, words):
    tokens = prose(rng, words).split()
    for _ in range(2):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def score_texts(spark, model, texts):
    return np.array(
        [
            row[0]
            for row in documents(spark, texts).select(model.score("text")).collect()
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (insulting if doc_id % 5 == 0 else prose)(rng, rng.randint(3, 150))
        for doc_id in range(600)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(610)] + [
        (0, 1),
        (1, None),
        (None, 1),
    ]
    train_df = documents(spark, [*texts, None, "", "?!"])
    return ToxicityModel.fit(
        train_df,
        create_test_df(spark, labels, LABELS_SCHEMA),
        sample_size=200,
        training=TrainingConfig(steps=60),
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(1)
    scores = score_texts(
        spark,
        model,
        [
            make_text(rng, rng.randint(3, 400))
            for _ in range(100)
            for make_text in (prose, insulting)
        ],
    )
    assert (
        (scores[0::2] < 0.3).all()
        and (scores[1::2] > 0.7).all()
        and (scores <= 1).all()
    )


def test_detects_insults_anywhere_in_long_text_and_in_unseen_word_forms(spark, model):
    words = prose(random.Random(2), 100_000).split()
    toxic_texts = [
        " ".join([*words[:i], "GROBNIX,", "wugwump!", *words[i:]])
        for i in (0, 47, 63, 54_321, 100_000)
    ]
    clean_score, *toxic_scores = score_texts(
        spark, model, [" ".join(words), *toxic_texts, "kari grobnixes mosu zlorpfully"]
    )
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def reference_window_logit(weights, vectors):
    """Compute the bidirectional GRU's logit for a single window, one word and one direction at a time."""
    states_by_direction = []
    for direction, step in enumerate((1, -1)):
        states = [np.zeros(weights["recurrent"].shape[2])]
        for vector in vectors[::step]:
            input_proj = np.split(
                weights["input"][direction] @ vector + weights["bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ states[-1], 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                update * states[-1]
                + (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )
        states_by_direction.append(states[1:][::step])
    states = np.hstack(states_by_direction)
    attention = np.exp(states @ weights["attention"])
    return (
        attention @ states @ weights["output"] / attention.sum() + weights["offset"][0]
    )


@pytest.mark.parametrize("length", [1, 62, 63, 110, 111, 500])
def test_text_logit_matches_max_reference_window_logit(model, length):
    classifier = model.classifier
    words = insulting(random.Random(length), length).split()
    vectors = [
        classifier.embeddings[classifier._known_features(pa.array([word]))[0]].sum(
            axis=0
        )
        for word in words
    ]
    starts = {*range(0, len(words) - 64, 48), max(0, len(words) - 64)}
    max_logit = max(
        reference_window_logit(classifier.weights, vectors[start : start + 64])
        for start in starts
    )
    assert classifier.logits(pa.array(["ka", " ".join(words)]))[1] == pytest.approx(
        max_logit, abs=1e-3
    )


def test_texts_without_words_score_zero_and_duplicates_score_equally(spark, model):
    assert score_texts(spark, model, [None, "", " ?! "]).tolist() == [0, 0, 0]
    first_score, _, duplicate_score = score_texts(
        spark, model, ["kari grobnix", prose(random.Random(3), 500), "kari grobnix"]
    )
    assert first_score == pytest.approx(duplicate_score)
    assert len(score_texts(spark, model, [])) == 0


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_scores_zero_when_trained_on_fewer_than_two_classes(spark, labels):
    model = ToxicityModel.fit(
        documents(spark, ["grobnix"] * len(labels)),
        create_test_df(spark, labels, LABELS_SCHEMA),
    )
    assert score_texts(spark, model, ["grobnix"]).tolist() == [0]


def test_fits_on_two_examples_and_scores_very_long_word():
    classifier = WindowClassifier.fit(
        pa.array(["a", "b"]), np.array([True, False]), TrainingConfig(steps=3)
    )
    assert np.isfinite(classifier.logits(pa.array(["a", "語" * 1_000_000]))).all()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    grad_logits = rng.normal(size=4)
    grad_weights, grad_inputs = gru.backward(
        weights, gru.forward(weights, inputs, mask, remember=True), grad_logits
    )
    for values, gradient in [
        (inputs, grad_inputs),
        *((weights[name], grad_weights[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        baseline_logits = gru.forward(weights, inputs, mask).logits
        values += perturbation
        finite_difference = (
            gru.forward(weights, inputs, mask).logits - baseline_logits
        ) @ grad_logits
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_gru_is_order_sensitive_and_ignores_padding():
    rng = np.random.default_rng(1)
    weights = gru.init_weights(3, 4, rng)
    inputs = rng.normal(size=(6, 1, 3))
    full_mask = np.ones((4, 1), bool)
    unpadded_logits = gru.forward(weights, inputs[:4], full_mask).logits
    assert gru.forward(
        weights, inputs, np.arange(6)[:, None] < 4
    ).logits == pytest.approx(unpadded_logits)
    assert gru.forward(
        weights, inputs[[1, 0, 2, 3]], full_mask
    ).logits != pytest.approx(unpadded_logits)
