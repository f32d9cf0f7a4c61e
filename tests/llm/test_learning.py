from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodgebook.llm.linear import (
    fit_calibrated,
    fit_lasso,
    logistic_loss,
    sigmoid,
    squared_hinge_loss,
)
from lodgebook.llm.ngrams import SparseRows, character_ngrams, ngram_vectors
from lodgebook.llm.samples import collect_examples, sample_labelled_examples
from lodgebook.llm.trees import grow_tree, predict


def test_ngram_vectors_count_code_points_within_each_text():
    texts = ["aé😀aé", "", "a", "éa"]
    vectors = ngram_vectors(len(texts), *character_ngrams(pa.array(texts), (2, 3)))
    for row, text in enumerate(texts):
        counts = Counter(
            text[start : start + order]
            for order in (2, 3)
            for start in range(len(text) - order + 1)
        )
        frequencies = sorted(count / counts.total() for count in counts.values())
        assert sorted(vectors.take(np.array([row])).values ** 2) == pytest.approx(
            frequencies
        )


@pytest.mark.parametrize("loss", [logistic_loss, squared_hinge_loss])
def test_probabilities_are_calibrated_under_strong_regularization(loss):
    def one_hot_encode(features: np.ndarray) -> SparseRows:
        return SparseRows(
            features, np.ones(len(features)), np.arange(len(features) + 1)
        )

    positive_rates = np.array([0.2, 0.5, 0.8])
    features = np.repeat(np.arange(3), 2000)
    model = fit_calibrated(
        one_hot_encode(features),
        np.random.default_rng(0).random(6000) < positive_rates[features],
        loss,
        3000,
    )
    assert model.probability(one_hot_encode(np.arange(3))) == pytest.approx(
        positive_rates, abs=0.04
    )


def test_lasso_satisfies_optimality_conditions_and_is_sparse():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.4
    targets = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    weights, bias = fit_lasso(features, targets, penalty=30)
    neg_gradient = (targets - sigmoid(features @ weights + bias)) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        neg_gradient[:2] == pytest.approx([30, -30], abs=0.01)
        and np.abs(neg_gradient[2:]).max() <= 30
    )


def test_decision_tree_learns_conjunction():
    features = {"x": np.repeat(np.arange(10.0), 10), "y": np.tile(np.arange(10.0), 10)}
    targets = ((features["x"] > 6) & (features["y"] <= 4)).astype(float)
    tree = list(grow_tree(features, targets, depth=5, min_rows=1))
    assert [list(map(str, node.path)) for node in tree if node.value == 1] == [
        ["x > 6.5", "y <= 4.5"]
    ]
    assert (predict(tree, features) == targets).all()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 7, id) AS doc_id",
        "repeat('x', int(id % 50)) AS text",
        "IF(id < 60, 'rare', 'common') AS lang",
    )
    texts, labels = collect_examples(
        sample_labelled_examples(docs, "lang", 40, balanced=True), 10**6
    )
    assert len(texts) == 40 and 10 < labels.count("rare") < 30
    capped_texts, _ = collect_examples(
        sample_labelled_examples(docs.repartition(5), "lang", 40, balanced=True), 300
    )
    assert 250 < sum(map(len, capped_texts)) <= 300 and capped_texts[:5] == texts[:5]
