"""Test the quality classifier's feature extraction, training, calibration and scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from linkflow.llm.quality_classifier import (
    BIN_EDGES,
    FEATURE_NAMES,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    extract_text_features,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def graded(number: int) -> tuple[str, int]:
    """Return a text and its label. Only mid-length, non-uppercase texts are positive, so the classes are not linearly separable."""
    text = generate_text(number, (8, 80, 800, 80)[number % 4] + number % 7)
    return text.upper() if number % 4 == 3 else text, int(number % 4 == 1)


@pytest.fixture(scope="module")
def model(spark):
    docs = create_docs_df(
        spark,
        [(doc_id, graded(doc_id)[0]) for doc_id in range(200)]
        + [(None, "x"), (900, None)],
    )
    labels = [(doc_id, graded(doc_id)[1]) for doc_id in range(200)] + [
        (None, 1),
        (900, None),
        (1, 1),
        (777, 0),
    ]
    return fit_quality_model(
        add_conflicting_columns(docs).repartition(5),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_extracts_features_from_short_text():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_text_features(["Ab 1# é.\nx x\nx x".encode()])[0],
            strict=True,
        )
    )
    assert (
        features["upper_share"],
        features["digit_share"],
        features["foreign_share"],
    ) == approx((0.1, 0.1, 0.1))
    assert (features["repeated_word_share"], features["repeated_line_share"]) == approx(
        (3 / 7, 0.2)
    )
    assert not extract_text_features([b"", b" \n"]).any()


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)[:, :-1]
    assert features @ features.T == approx(
        np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2),
        abs=0.03,
    )


def test_isotonic_regression_matches_min_max_formula():
    values, weights = np.random.default_rng(2).random((2, 25))

    def weighted_mean(first: int, last: int) -> float:
        return np.average(values[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(
            min(weighted_mean(first, last) for last in range(i, 25))
            for first in range(i + 1)
        )
        for i in range(25)
    ]
    assert fit_isotonic_regression(values, weights) == approx(expected)


def test_distributed_normal_equations_match_local_fit(model):
    texts, labels = zip(*map(graded, range(200)))
    design_matrix = model.features(
        extract_text_features([text.encode() for text in texts])
    )
    assert design_matrix.T @ (
        design_matrix @ model.weights - labels
    ) + 0.1 * model.weights == approx(0, abs=1e-8)
    assert (np.diff(model.knots) > 0).all() and (
        np.diff(model.probabilities) >= 0
    ).all()


def test_calibration_matches_leave_one_out_refits(model):
    texts, labels = map(np.array, zip(*map(graded, range(200))))
    design_matrix = model.features(
        extract_text_features([text.encode() for text in texts])
    )

    def score_leave_one_out(index: int) -> float:
        train_matrix = np.delete(design_matrix, index, axis=0)
        inverse = np.linalg.pinv(
            train_matrix @ train_matrix.T + 0.1 * np.eye(len(train_matrix)),
            hermitian=True,
        )
        return (
            design_matrix[index] @ train_matrix.T @ inverse @ np.delete(labels, index)
        )

    scores = np.array([score_leave_one_out(index) for index in range(200)])
    bin_ids = np.searchsorted(BIN_EDGES, scores)
    bin_masks = [bin_ids == bin_id for bin_id in np.unique(bin_ids)]
    positive_rates, bin_counts = np.array(
        [(labels[mask].mean(), mask.sum()) for mask in bin_masks]
    ).T
    assert model.knots == approx([scores[mask].mean() for mask in bin_masks], abs=1e-6)
    assert model.probabilities == approx(
        fit_isotonic_regression(positive_rates, bin_counts)
    )


def test_classifies_held_out_texts_correctly(spark, model):
    scored_df = score_quality(
        create_docs_df(
            spark, [(doc_id, graded(doc_id)[0]) for doc_id in range(200, 300)]
        ),
        model,
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "predicted")) == [
        (doc_id, graded(doc_id)[1]) for doc_id in range(200, 300)
    ]


def test_scores_are_calibrated_to_noisy_labels(spark):
    docs = create_docs_df(
        spark,
        [
            (doc_id, "calm words" if doc_id % 2 else "LOUD ### !!!")
            for doc_id in range(4000)
        ],
    )
    labels = [
        (doc_id, int(doc_id % 20 < (16 if doc_id % 2 else 6))) for doc_id in range(4000)
    ]
    scores = fit_quality_model(docs, create_df(spark, labels, LABELS_SCHEMA)).scores(
        [b"calm words", b"LOUD ### !!!"]
    )
    assert scores == approx([0.8, 0.3], abs=0.05)


def test_edge_case_rows(spark, model):
    rows = score_quality(
        add_conflicting_columns(
            create_docs_df(spark, make_edge_case_documents()), "score"
        ),
        model,
    ).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    assert (
        rows[0].score == rows[1].score == rows[2].score
        and rows[5].score == rows[6].score
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        create_docs_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert model.scores([b"", b"some words"]).tolist() == [0.5, 0.5]
    assert score_quality(create_docs_df(spark, []), model).count() == 0
