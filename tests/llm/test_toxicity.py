"""Tests for the toxicity model. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from lanewise.llm import recurrent
from lanewise.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from lanewise.llm.window_model import Hyperparameters, Windows
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    random_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def insert_phrases(rng: random.Random, words: list[str], phrases: list[str]) -> str:
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)

    def make_text(toxic: bool) -> str:
        insults = [f"grax{suffix}" for suffix in random_words(rng, 3 * toxic)]
        return insert_phrases(rng, random_words(rng, rng.randint(5, 200)), insults)

    return [(make_text(i % 6 == 0), int(i % 6 == 0)) for i in range(count)]


def fit_model(spark, examples: list[tuple], **options):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    invalid_labels = [(None, 1), (0, None), (10**9, 1)]
    labels_df = with_conflicting_columns(
        make_df(spark, labels * 2 + invalid_labels, LABEL_SCHEMA)
    )
    return fit_toxicity(
        documents(spark, [text for text, _ in examples]), labels_df, **options
    )


def scores(spark, model, texts: list[str | None]) -> np.ndarray:
    return np.array(
        collect_sorted(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    )[:, 1]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, [*make_labelled_texts(12, 600), (None, 1), ("", 0)])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(13)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in recurrent.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.tri(5, 4, dtype=bool)
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = recurrent.backward(
        weights, recurrent.forward(weights, inputs, mask, True)[1], d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        step = 1e-7 * rng.normal(size=values.shape)
        baseline = recurrent.forward(weights, inputs, mask)[0]
        values += step
        finite_difference = (
            recurrent.forward(weights, inputs, mask)[0] - baseline
        ) @ d_outputs
        assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_windows_cover_each_word_twice_within_document_boundaries():
    offsets = np.array([0, 0, 1, 5, 13, 40])
    windows = Windows(offsets, stride=4)
    words = windows.words(slice(None), np.arange(40))
    assert np.bincount(words[words >= 0]).tolist() == [2] * 40
    assert (
        (np.searchsorted(offsets, words, "right") - 1 == windows.texts) | (words < 0)
    ).all()


def test_classifies_held_out_texts_with_unseen_word_forms(spark, model):
    texts, labels = zip(*make_labelled_texts(14, 600))
    assert np.mean((scores(spark, model, texts) >= 0.5) == labels) > 0.99


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    clean_text = " ".join(random_words(random.Random(15), 50_000))
    toxic_passage = "GRAXKA, lo graxmi graxzu!"
    toxicity_scores = scores(
        spark,
        model,
        [
            clean_text,
            f"{toxic_passage} {clean_text}",
            f"{clean_text} {toxic_passage} {clean_text}",
            f"{clean_text} {toxic_passage}",
        ],
    )
    assert (toxicity_scores >= 0.5).tolist() == [False, True, True, True]


def test_learns_word_order_when_word_counts_are_uninformative(spark):
    rng = random.Random(16)
    examples = [
        (
            insert_phrases(
                rng, random_words(rng, 6), ["you rot" if i % 2 else "rot you"]
            ),
            i % 2,
        )
        for i in range(2_300)
    ]
    texts, labels = zip(*examples[2_000:])
    toxicity_scores = scores(
        spark,
        fit_model(spark, examples[:2_000], design=Hyperparameters(stride=8, passes=6)),
        texts,
    )
    assert np.mean((toxicity_scores >= 0.5) == labels) > 0.9


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    rows = [(None, None), (1, ""), (2, " !? "), *[(3, "graxka graxlo graxmi")] * 2]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    assert collect_sorted(score_toxicity(docs_df, model), "doc_id", "round(score)") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
    ]
    assert collect_sorted(drop_toxic(docs_df, model)) == collect_sorted(docs_df)[:3]
    assert scores(spark, model, [None]) < 0.5
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("examples", [[], [("ka lo", 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, examples):
    assert scores(spark, fit_model(spark, examples), ["graxka", None]) == pytest.approx(
        0.001
    )
