"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting only requires fixed-size
normal equations. These are summed across partitions, so every labelled document is used for training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkflow.llm.arrays import repeated
from linkflow.llm.samples import join_labels
from linkflow.llm.tasks import per_text, sum_over_batches
from linkflow.llm.texts import (
    ByteClass,
    count_character_classes,
    repeated_ngram_mask,
    find_line_spans,
    find_word_spans,
)
from linkflow.plans.scratch import scratch_scope, stage

FEATURE_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    *(f"{kind.name.lower()}_share" for kind in ByteClass if kind < ByteClass.SPACE),
    "repeated_word_share",
    "stutter_share",
    "repeated_phrase_share",
    "repeated_line_share",
)
PHRASE_WORDS = 5

# Calibration bins for ridge scores, whose targets are 0 and 1. Out-of-range scores fall into the two outer bins.
BIN_EDGES = np.linspace(-0.5, 1.5, 1023)
ROW_BATCH_SIZE = 4096


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row per text, with columns in ``FEATURE_NAMES`` order. A text without words gets all zeros."""
    words = find_word_spans(texts)
    lines = find_line_spans(texts)
    line_class_counts = count_character_classes(lines)
    text_class_counts = lines.per_text(line_class_counts)
    line_lengths = line_class_counts.sum(axis=1)
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(text_class_counts.sum(axis=1), 1)
    is_repeated_word = repeated(words.hashes, words.owners)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log(n_characters / n_words),
            np.log(n_words / np.maximum(lines.per_text(line_lengths > 0), 1)),
            text_class_counts / n_characters[:, None],
            words.per_text(is_repeated_word) / n_words,
            words.per_text(
                is_repeated_word & (words.hashes == np.roll(words.hashes, 1))
            )
            / n_words,
            words.per_text(repeated_ngram_mask(words, PHRASE_WORDS)) / n_words,
            lines.per_text(line_lengths * repeated(lines.hashes, lines.owners))
            / n_characters,
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel. The last feature is a constant 1 (bias)."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, widths: np.ndarray, n_features: int, seed: int) -> FourierFeatures:
        """Sample random features for the kernel exp(-|(x - y) / widths|² / 2)."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(widths), n_features)) / widths[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, text_features: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            text_features @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and a non-decreasing calibration curve through (``knots``, ``probabilities``)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks = np.split(
            extract_text_features(texts),
            range(ROW_BATCH_SIZE, len(texts), ROW_BATCH_SIZE),
        )
        ridge_scores = np.concatenate(
            [self.features(chunk) @ self.weights for chunk in chunks]
        )
        return np.interp(ridge_scores, self.knots, self.probabilities)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents with a row in ``labels`` (``doc_id`` and ``label``, where 1 means good quality).

    ``bandwidth`` is the kernel width in standard deviations of each text feature. Calibration uses each document's
    leave-one-out score, which ridge regression gives in closed form, so no holdout set is needed.
    Null labels and ids are ignored, and duplicate rows are each counted. Without labels, every score is 0.5.
    """
    spark = docs.sparkSession
    n_weights = n_features + 1
    features_col = per_text(
        spark,
        lambda texts: {"values": list(extract_text_features(texts))},
        "values array<double>",
    )
    with scratch_scope(spark):
        examples = stage(
            join_labels(
                docs.select("doc_id", features_col["values"].alias("statistics")),
                labels,
            )
        )
        feature_map = FourierFeatures.draw(
            bandwidth * _compute_feature_stddevs(examples), n_features, seed
        )

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            design = feature_map(_get_feature_matrix(batch))
            return np.vstack([design.T @ design, batch["label"].to_numpy() @ design])

        sums = sum_over_batches(
            examples, compute_normal_equations, (n_weights + 1) * n_weights
        ).reshape(n_weights + 1, n_weights)
        # Avoid np.linalg.inv: the multithreaded LU in some OpenBLAS versions hangs after a fork.
        inverse = np.linalg.pinv(sums[:-1] + ridge * np.eye(n_weights), hermitian=True)
        weights = inverse @ sums[-1]

        def compute_bin_stats(batch: pa.RecordBatch) -> np.ndarray:
            design = feature_map(_get_feature_matrix(batch))
            label = batch["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            loo_scores = (design @ weights - leverage * label) / (1 - leverage)
            bins = np.searchsorted(BIN_EDGES, loo_scores)
            return np.column_stack(
                [
                    np.bincount(bins, value, len(BIN_EDGES) + 1)
                    for value in (None, loo_scores, label)
                ]
            )

        bin_stats = sum_over_batches(
            examples, compute_bin_stats, 3 * (len(BIN_EDGES) + 1)
        ).reshape(-1, 3)
    counts, score_sums, label_sums = (
        bin_stats[bin_stats[:, 0] > 0].T
        if bin_stats.any()
        else np.array([[1], [0], [0.5]])
    )
    return QualityModel(
        feature_map,
        weights,
        score_sums / counts,
        fit_isotonic_regression(label_sums / counts, counts),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that a text is good, and ``predicted``, 1 if ``score`` >= 0.5.

    Rows are scored independently, with no shuffle. Null, empty and blank texts all get the same score.
    """
    score = per_text(
        docs.sparkSession, lambda texts: {"score": model.scores(texts)}, "score double"
    )["score"]
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_length = pools.pop()
            value = (prev_value * prev_weight + value * weight) / (prev_weight + weight)
            weight, length = prev_weight + weight, prev_length + length
        pools.append((value, weight, length))
    return np.repeat(
        [value for value, _, _ in pools], [length for _, _, length in pools]
    )


def _get_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _compute_feature_stddevs(examples: DataFrame) -> np.ndarray:
    """Return each feature's standard deviation, with a lower bound to avoid amplifying near-constant features."""
    moments = sum_over_batches(
        examples,
        lambda batch: (_get_feature_matrix(batch)[..., None] ** np.arange(3)).sum(
            axis=0
        ),
        3 * len(FEATURE_NAMES),
    )
    _, mean, mean_square = moments.reshape(-1, 3).T / max(moments[0], 1)
    return np.sqrt(np.maximum(mean_square - mean**2, 0.05**2))
