"""Tests for the quality classifier. The low-quality text is synthetic."""

from itertools import pairwise

import numpy as np
import pytest

from candlewick.llm import quality_model, random_indexing
from candlewick.llm.labelled import sample_training_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_labels_df,
    make_documents_from_texts,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

COUNT, SEEN = 600, 450


def make_text(doc_id: int) -> str:
    """Generate a document's text. Every fourth one is low quality, in one of three ways."""
    words = generate_text(doc_id, 60 + doc_id % 100).split()
    low_quality_texts = [
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(words[:3] * 40),
    ]
    return low_quality_texts[doc_id % 3] if doc_id % 4 == 0 else " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_from_texts(
        spark, [make_text(doc_id) for doc_id in range(COUNT)]
    )


@pytest.fixture(scope="module")
def labels(spark):
    return make_labels_df(
        spark, "quality", [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(SEEN)]
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return quality_model.train(docs, labels)


def test_model_classifies_held_out_documents_accurately(docs, model):
    scored_rows = quality_model.score(docs.filter(docs.doc_id >= SEEN), model).collect()
    assert (
        np.mean([(row.score >= 0.7) == (row.doc_id % 4 > 0) for row in scored_rows])
        >= 0.97
    )


def test_context_sums_include_index_vectors_of_all_neighbours(spark):
    texts = ["a b a c", "c d", "alone", None, "", "a b a c"]
    expected = np.zeros((random_indexing.HASH_SLOTS, random_indexing.DIMENSIONS), int)
    for dimensions, sign in random_indexing.build_index_entries():
        for text in filter(None, texts):
            for left, right in pairwise(random_indexing.hash_words(text.encode())):
                expected[left, dimensions[right]] += sign
                expected[right, dimensions[left]] += sign
    context_sums = random_indexing.compute_context_sums(
        make_documents_from_texts(spark, texts).repartition(3)
    )
    np.testing.assert_array_equal(context_sums, expected)


def test_pooling_does_not_truncate_long_text(model):
    text = EDGE_CASE_TEXTS[-1].encode()
    word_vectors = model.vectors[random_indexing.hash_words(text)].astype(float)
    pooled = random_indexing.pool(text, model.vectors)
    np.testing.assert_allclose(pooled[:-4], word_vectors.mean(axis=0), atol=1e-4)
    assert pooled[-3] == pytest.approx(
        (word_vectors[1:] * word_vectors[:-1]).sum() / len(word_vectors), abs=1e-4
    )


def test_network_learns_nonlinear_xor_boundary():
    features = np.random.default_rng(0).normal(5, 3, (1000, 2))
    targets = ((features[:, 0] > 5) ^ (features[:, 1] > 5)).astype(int)
    network = quality_model.fit_network(features[:800], targets[:800])
    assert np.mean((network.logits(features[800:]) > 0) == targets[800:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert quality_model.fit_temperature(3 * logits, targets) == pytest.approx(
        3, rel=0.05
    )


def test_training_sample_is_bounded_and_ignores_duplicates(docs, labels):
    baseline = sample_training_data(docs, labels, "quality", 100).collect()
    duplicated_dfs = [
        add_conflicting_columns(df.union(df).repartition(3)) for df in (docs, labels)
    ]
    assert len(baseline) == 100
    assert sorted(
        sample_training_data(*duplicated_dfs, "quality", 100).collect()
    ) == sorted(baseline)


def test_edge_case_texts_get_valid_scores(spark, model):
    docs = make_documents_from_texts(spark, EDGE_CASE_TEXTS)
    rows = check_and_drop_conflicting_columns(
        quality_model.score(add_conflicting_columns(docs.union(docs), "score"), model)
    )
    scores = [row["score"] for row in rows]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_train_and_score_handle_empty_input(spark, docs, labels):
    untrained_model = quality_model.train(make_documents_from_texts(spark, []), labels)
    assert quality_model.score(docs, untrained_model).first().score == 0.5
    assert quality_model.score(
        make_documents_from_texts(spark, []), untrained_model
    ).isEmpty()


def test_trains_on_edge_case_texts_with_single_class(spark):
    docs = make_documents_from_texts(spark, EDGE_CASE_TEXTS)
    model = quality_model.train(
        docs, make_labels_df(spark, "quality", [(n, 1) for n in range(9)])
    )
    assert all(row.score > 0.5 for row in quality_model.score(docs, model).collect())
