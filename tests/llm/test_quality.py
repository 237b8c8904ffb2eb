"""Test the quality classifier's components, its held-out accuracy, and its scores against a dense reference model."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tillcast.llm import quality
from tillcast.llm.quality import fit_quality_model
from tillcast.sources.scratch import create_literal_df


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def make_synthetic_text(doc_id):
    """Generate random text, left clean for even IDs and corrupted in one of three ways for odd IDs."""
    text = generate_text(doc_id, 20 + doc_id % 50)
    corrupted = [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        f"{text.split()[0]} " * 30,
    ]
    return corrupted[doc_id % 3] if doc_id % 2 else text


def test_log_count_ratios():
    actual = quality.log_count_ratios(np.array([[0, 3, 0], [5, 1, 0]]))
    assert actual.tolist() == pytest.approx(
        [math.log((6 / 9) / (1 / 6)), math.log((2 / 9) / (4 / 6)), 0]
    )


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "GRADIENT_TOLERANCE", 1e-6)
    rng = np.random.default_rng(2)
    samples = rng.normal(size=(40, 3))
    labels = np.sign(samples @ [1, -2, 0] + rng.normal(0.5, 1, 40))
    weights, intercept = quality.dual_coordinate_descent(
        [(np.arange(3), sample) for sample in samples], labels, cost=0.5
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(0, 1 - labels * (samples @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], intercept)
    assert all(
        loss(solution) < loss(solution + delta)
        for delta in rng.normal(0, 0.01, (500, 4))
    )


def test_scores_match_dense_reference_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "GRADIENT_TOLERANCE", 1e-7)
    texts = [make_synthetic_text(doc_id) for doc_id in range(30)]
    labels = np.resize([1, -1], 20)
    features, offsets = quality.NgramFeaturizer().of(pa.array(texts))
    unique_features, column_indices = np.unique(features, return_inverse=True)
    binary_features = np.zeros((len(texts), len(unique_features)))
    binary_features[np.repeat(range(len(texts)), np.diff(offsets)), column_indices] = 1

    pos_counts, neg_counts = (
        binary_features[:20][labels == label].sum(axis=0) for label in (1, -1)
    )
    smoothed_probs = [
        (counts + 1) / (counts.sum() + quality.NUM_FEATURES)
        for counts in (pos_counts, neg_counts)
    ]
    samples = (
        binary_features
        * np.log(smoothed_probs[0] / smoothed_probs[1])
        * (pos_counts + neg_counts > 0)
    )
    samples = np.column_stack(
        [samples / np.linalg.norm(samples, axis=1, keepdims=True), np.ones(len(texts))]
    )
    # Solve the SVM dual by projected gradient ascent, updating all multipliers at once.
    signed_samples = samples[:20] * labels[:, None]
    multipliers = np.zeros(20)
    kernel = signed_samples @ signed_samples.T
    for _ in range(50_000):
        multipliers = np.clip(multipliers + (1 - kernel @ multipliers) / 40, 0, 1)
    expected = 1 / (
        1 + np.exp(-quality.SCORE_SLOPE * samples @ (multipliers @ signed_samples))
    )

    docs_df = make_documents_df(spark, enumerate(texts))
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(20)]),
    )
    assert collect_by_doc_id(model.transform(docs_df), "score") == pytest.approx(
        dict(enumerate(expected)), abs=1e-4
    )


def test_model_fit_on_capped_sample_generalizes_regardless_of_partitioning(spark):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(400)]
    labels_df = make_labels_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
    )
    model, repartitioned_model = (
        fit_quality_model(
            make_documents_df(spark, rows, num_partitions), labels_df, max_examples=150
        )
        for num_partitions in (2, 5)
    )
    predicted = collect_by_doc_id(
        model.transform(make_documents_df(spark, rows[300:])), "predicted"
    )
    assert predicted == {doc_id: 1 - doc_id % 2 for doc_id in range(300, 400)}
    np.testing.assert_array_equal(model.weights, repartitioned_model.weights)

    edge_case_scores = collect_by_doc_id(
        model.transform(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))), "score"
    )
    assert edge_case_scores[0] == edge_case_scores[1] == edge_case_scores[2] and all(
        0 <= score <= 1 for score in edge_case_scores.values()
    )


@pytest.mark.parametrize(
    ("rows", "side"),
    [
        ([], 0),
        ([(1, 0), (1, 1), (2, None), (2, 7), (None, 0)], 0),
        ([(1, 0), (1, 0), (1, 1)], -1),
        ([(2, 1)], 1),
    ],
)
def test_too_few_labels_give_a_constant_score(spark, rows, side):
    docs_df = make_documents_df(spark, [(1, "one"), (2, None), (None, "three")])
    (score,) = set(
        collect_by_doc_id(
            fit_quality_model(docs_df, make_labels_df(spark, rows)).transform(docs_df),
            "score",
        ).values()
    )
    assert np.sign(score - 0.5) == side
