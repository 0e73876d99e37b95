"""Tests for the toxicity classifier. The toxic words and phrases are synthetic."""

import math
from random import Random

import numpy as np
import pytest

from candlewick.llm import toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_labels_df,
    make_documents_from_texts,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

COUNT, SEEN = 1200, 900


def make_text(doc_id: int) -> str:
    """Generate a document that is toxic if ``doc_id`` is a multiple of three.

    Toxic documents contain either a toxic word or a skip-gram that appears in reverse order
    in the non-toxic ones.
    """
    rng = Random(doc_id)
    filler_word = rng.choice(VOCABULARY)
    phrase = f"turnip {filler_word} you"
    if doc_id % 3 == 0:
        phrase = rng.choice(["Blockhead!", "NITWIT,", f"you {filler_word} turnip"])
    return f"{generate_text(doc_id, 30)} {phrase} {generate_text(-doc_id - COUNT, 30)}"


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_from_texts(
        spark, [make_text(doc_id) for doc_id in range(COUNT)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(
        spark, "toxic", [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(SEEN)]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return toxicity.train(docs, labels, rows_per_learner=450)


def test_classifies_held_out_documents_by_unigrams_and_skip_grams(docs, model):
    scored = toxicity.score(docs.filter(docs.doc_id >= SEEN), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored]) >= 0.98
    )


def test_model_weights_are_sparse(model):
    train_features = {
        feature
        for n in range(SEEN)
        for feature in toxicity.features(make_text(n).encode())
    }
    assert 3 <= len(model.features) < len(train_features) / 1000
    assert toxicity.features(b"nitwit")[0] in model.features


def test_training_ignores_row_order_duplicates_and_invalid_labels(
    spark, docs, labels, model
):
    invalid_labels = [
        (None, 1),
        (SEEN, None),
        (SEEN + 1, 0),
        (SEEN + 1, 1),
        (SEEN + 2, 7),
        (-5, 1),
    ]
    noisy_labels = add_conflicting_columns(
        labels.union(labels).union(make_labels_df(spark, "toxic", invalid_labels))
    )
    shuffled_docs = add_conflicting_columns(docs.union(docs).repartition(5), "toxic")
    retrained = toxicity.train(shuffled_docs, noisy_labels, rows_per_learner=450)
    np.testing.assert_array_equal(retrained.features, model.features)
    np.testing.assert_allclose(retrained.weights, model.weights)


def test_update_matches_ftrl_proximal_reference():
    config = toxicity.FtrlConfig(
        alpha=0.5, beta=1, l1=0.2, l1_growth=0.1, l2=0.3, epochs=3
    )
    inputs, z, n = [1300**0.25, 1], [0, 0], [0, 0]
    for _ in range(config.epochs):
        penalties = [0.2 + 0.1 * n[0] ** 0.5, 0]
        weights = [
            max(-z[i] - penalties[i], 0) / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
            for i in (0, 1)
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, inputs))) - 1
        for i, gradient in enumerate(error * np.array(inputs)):
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    accumulators = config.learn([(np.array([7]), 1)])
    np.testing.assert_allclose(
        [state[[7, -1]] for state in accumulators], [z, n], rtol=1e-5
    )


def test_long_text_is_not_truncated(spark, model):
    long_text = generate_text(1, 5_000)
    non_toxic, toxic = toxicity.score(
        make_documents_from_texts(spark, [long_text, f"{long_text} nitwit"]), model
    ).collect()
    assert toxic.score > non_toxic.score


def test_scores_every_edge_case_row(spark, model):
    docs = make_documents_from_texts(spark, EDGE_CASE_TEXTS)
    rows = check_and_drop_conflicting_columns(
        toxicity.score(add_conflicting_columns(docs.union(docs), "score"), model)
    )
    scores = [row["score"] for row in rows]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:3] == pytest.approx([1 / (1 + math.exp(-model.intercept))] * 3)


def test_empty_tables(spark, docs, labels):
    untrained = toxicity.train(docs, labels.limit(0))
    assert toxicity.score(docs, untrained).first().score == 0.5
    empty_docs = make_documents_from_texts(spark, [])
    assert toxicity.score(empty_docs, toxicity.train(empty_docs, labels)).isEmpty()
