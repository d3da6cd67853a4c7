"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from linkflow.llm.arrays import expand_segment_indices

# By default, longer sequences are split into segments of this length for training.
SEGMENT_LENGTH = 64


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF that scores ``features @ weights`` per item labelled 1, plus ``transitions[a, b]`` per transition."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 1.0,
        piece_length: int = SEGMENT_LENGTH,
    ) -> LinearChainCRF:
        """Maximize the L2-regularized conditional log-likelihood of sequences with the given ``lengths``.

        The 0-to-1 and 1-to-0 transitions share one parameter, and self-transitions are fixed at zero. Otherwise the
        transitions could favour one label, which would bias the model against short sequences.

        Sequences are split into segments of ``piece_length`` items to bound the sequential work per iteration. Every
        item is used, but transitions across segment boundaries are ignored. Decoding always uses whole sequences.
        """
        positions = expand_segment_indices(lengths)[1] % piece_length
        successors = np.flatnonzero(positions)
        observed = np.append(
            labels @ features, np.sum(labels[successors - 1] != labels[successors])
        )

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-1], params[-1] * (1 - np.eye(2)))

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            marginals, transition_counts, log_partition = build_model(
                params
            ).expectations(features, positions)
            loss = (
                log_partition - observed @ params + l2_penalty * (params @ params) / 2
            )
            return (
                loss,
                np.append(
                    marginals @ features,
                    transition_counts[0, 1] + transition_counts[1, 0],
                )
                - observed
                + l2_penalty * params,
            )

        initial_params = np.zeros(len(observed))
        return build_model(
            _minimize_bfgs(compute_loss_and_gradient, initial_params)
            if len(labels)
            else initial_params
        )

    def expectations(
        self, features: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return each item's marginal probability of label 1, expected transition counts, and the log partition function.

        Runs forward-backward on all sequences at once. ``positions`` is each item's zero-based index in its sequence.
        """
        odds = np.exp(np.clip(features @ self.weights, -200, 200))
        potentials = np.exp(self.transitions)
        emissions = np.column_stack([np.ones_like(odds), odds])
        indices_by_position = [
            np.flatnonzero(positions == position)
            for position in range(1, positions.max() + 1)
        ]
        alpha = _normalize_pairs(emissions)
        beta = np.ones_like(emissions)
        for indices in indices_by_position:
            alpha[indices] = _normalize_pairs(
                alpha[indices - 1] @ potentials * emissions[indices]
            )
        for indices in reversed(indices_by_position):
            beta[indices - 1] = _normalize_pairs(
                (beta[indices] * emissions[indices]) @ potentials.T
            )

        successors = np.flatnonzero(positions)
        prev_alpha = alpha[successors - 1]
        weighted_beta = (beta * emissions)[successors]
        normalizers = (prev_alpha @ potentials * weighted_beta).sum(
            axis=1, keepdims=True
        )
        log_partition = (
            np.log1p(odds[positions == 0]).sum()
            + np.log(
                (prev_alpha @ potentials * emissions[successors]).sum(axis=1)
            ).sum()
        )
        return (
            _normalize_pairs(alpha * beta)[:, 1],
            potentials * (prev_alpha.T @ (weighted_beta / normalizers)),
            log_partition,
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each whole sequence using Viterbi decoding. Ties resolve to label 1."""
        scores = (features @ self.weights).tolist()
        transitions = self.transitions.ravel().tolist()
        spans = zip(offsets.tolist(), offsets[1:].tolist())
        return np.array(
            [
                label
                for start, end in spans
                for label in _viterbi(scores[start:end], *transitions)
            ],
            bool,
        )


def _viterbi(
    scores: list[float],
    trans_00: float,
    trans_01: float,
    trans_10: float,
    trans_11: float,
) -> list[bool]:
    if not scores:
        return []
    best_0, best_1, backpointers = 0.0, scores[0], []
    for score in scores[1:]:
        backpointers.append(
            (
                best_1 + trans_10 >= best_0 + trans_00,
                best_1 + trans_11 >= best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + score,
        )
    labels = [best_1 >= best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex ``objective`` returning (value, gradient), using BFGS with backtracking line search."""
    value, gradient = objective(x)
    inv_hessian = np.eye(len(x))
    while (predicted_decrease := gradient @ inv_hessian @ gradient) > 1e-8 * (
        1 + abs(value)
    ):
        step = -inv_hessian @ gradient
        step /= max(1, np.abs(step).max())
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        projection = np.eye(len(x)) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        x, (value, gradient) = x + step, trial
    return x


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[:, :1] + pairs[:, 1:])
