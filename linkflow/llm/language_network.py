"""The language model's network: a GRU layer followed by a class-factored softmax (Goodman, 2001).

Inputs and targets are vocabulary ids called *units*, where ``unit // class_size`` is a unit's class. Unit 0 marks
the end of a document. A *lane* is one of the sequences processed in parallel along the batch dimension.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from linkflow.llm.arrays import lengths_to_offsets
from linkflow.llm.recurrent import (
    Adam,
    GruForwardPass,
    Weights,
    init_gru_weights,
    init_random_matrix,
    embedding_gradient,
)

END_UNIT = 0
MAX_LANES = 384

# Short streams use fewer lanes, so that a single pass still makes this many optimizer updates.
MIN_UPDATES = 250


@dataclass(frozen=True)
class LanguageNetwork:
    """The model weights and the window length for truncated backpropagation through time (BPTT)."""

    weights: Weights
    window: int

    @classmethod
    def from_frequencies(
        cls,
        frequencies: np.ndarray,
        embedding_size: int,
        state_size: int,
        window: int,
        seed: int,
    ) -> LanguageNetwork:
        """Create an untrained network that predicts units in proportion to ``frequencies``, shaped (class, member)."""
        rng = np.random.default_rng(seed)
        frequencies = np.maximum(frequencies, 1e-12)
        weights = {
            "embedding": init_random_matrix(rng, frequencies.size, embedding_size),
            **init_gru_weights(rng, "gru", embedding_size, state_size),
        }
        # The last column of an output layer is its bias.
        for layer, counts in (
            ("classes", frequencies.sum(axis=1)),
            ("members", frequencies),
        ):
            weights[layer] = np.zeros((*counts.shape, state_size + 1), np.float32)
            weights[layer][..., -1] = np.log(
                counts / counts.sum(axis=-1, keepdims=True)
            )
        # Initialize the update gates between nearly 0 and 0.5, so that the hidden state covers a range of timescales.
        weights["gru.bias"][:state_size, 0] = np.linspace(-3, 0, state_size)
        return cls(weights, window)

    def as_vector(self) -> np.ndarray:
        return np.concatenate(
            [weight.ravel() for weight in self.weights.values()], dtype=np.float64
        )

    def with_vector(self, vector: np.ndarray) -> LanguageNetwork:
        parts = np.split(
            vector.astype(np.float32),
            lengths_to_offsets([weight.size for weight in self.weights.values()])[1:-1],
        )
        weights = {
            name: part.reshape(weight.shape)
            for (name, weight), part in zip(self.weights.items(), parts)
        }
        return LanguageNetwork(weights, self.window)

    def train(self, stream: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Run one pass of truncated BPTT over concatenated documents, with linear learning rate decay."""
        n_lanes = int(np.clip(len(stream) // (self.window * MIN_UPDATES), 1, MAX_LANES))
        n_steps = -(-len(stream) // n_lanes)
        # The stream wraps around to fill the last lane.
        inputs, targets = (
            np.resize(units, (n_lanes, n_steps)).T.copy()
            for units in (np.roll(stream, 1), stream)
        )
        for start, window in self._windows(inputs, targets):
            optimizer.step(
                window.gradients(), learning_rate * (1 - 0.9 * start / n_steps)
            )

    def log_likelihoods(self, documents: list[np.ndarray]) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document. Every document must end in ``END_UNIT``."""
        positions, n_steps, n_lanes = _pack_into_lanes(
            [len(units) for units in documents]
        )
        packed = np.full((n_steps + 1, n_lanes), END_UNIT, np.uint16)
        for units, (start, lane) in zip(documents, positions):
            packed[start + 1 : start + 1 + len(units), lane] = units
        log_probs = np.empty((n_steps, n_lanes), np.float32)
        for start, window in self._windows(packed[:-1], packed[1:]):
            log_probs[start : start + self.window] = window.log_probabilities()
        return np.array(
            [
                log_probs[offset : offset + len(doc), lane].sum(dtype=float)
                for doc, (offset, lane) in zip(documents, positions)
            ]
        )

    def _windows(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[int, BpttWindow]]:
        state = None
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            window = BpttWindow(self.weights, inputs[steps], targets[steps], state)
            state = window.last_state
            yield start, window


class BpttWindow:
    """The forward pass over one BPTT window for all lanes, starting from the previous window's hidden ``state``."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray | None,
    ):
        self._weights, self._inputs = weights, inputs
        embeddings = weights["embedding"].take(inputs, axis=0).transpose(0, 2, 1)
        self._run = GruForwardPass(
            weights,
            "gru",
            embeddings,
            (inputs != END_UNIT).astype(embeddings.dtype),
            state,
        )
        self.last_state = self._run.states[-1]

        # Sort tokens by target class, so that each class's logits take a single matrix multiplication.
        n_classes, class_size, n_features = weights["members"].shape
        target_classes = targets.ravel() // class_size
        self._order = np.argsort(target_classes, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(target_classes, minlength=n_classes)
        ).tolist()
        self._classes = [
            (class_id, slice(*span))
            for class_id, span in enumerate(pairwise(offsets))
            if span[0] < span[1]
        ]
        states = np.ones((*inputs.shape, n_features), embeddings.dtype)
        states[..., :-1] = self._run.states.transpose(0, 2, 1)
        self._states = states.reshape(-1, n_features).take(self._order, axis=0)

        member_logits = np.empty((class_size, inputs.size), embeddings.dtype)
        for class_id, token_slice in self._classes:
            np.matmul(
                weights["members"][class_id],
                self._states[token_slice].T,
                out=member_logits[:, token_slice],
            )
        self._class_choice = _Softmax(
            weights["classes"] @ self._states.T, target_classes[self._order]
        )
        self._member_choice = _Softmax(
            member_logits, (targets.ravel() - target_classes * class_size)[self._order]
        )

    def log_probabilities(self) -> np.ndarray:
        """Return log P(class) + log P(unit | class) for each target, shaped (step, lane)."""
        log_probs = np.empty(self._inputs.size, self._states.dtype)
        log_probs[self._order] = (
            self._class_choice.log_probabilities()
            + self._member_choice.log_probabilities()
        )
        return log_probs.reshape(self._inputs.shape)

    def gradients(self) -> Weights:
        """Return the gradients of the mean negative log-likelihood. Overwrites buffers, so the window can't be reused."""
        weights, (n_steps, n_lanes) = self._weights, self._inputs.shape
        d_class_logits = self._class_choice.errors()
        d_member_logits = self._member_choice.errors()
        d_sorted_states = d_class_logits.T @ weights["classes"][:, :-1]
        d_members = np.zeros_like(weights["members"])
        for class_id, token_slice in self._classes:
            d_members[class_id] = (
                d_member_logits[:, token_slice] @ self._states[token_slice]
            )
            d_sorted_states[token_slice] += (
                d_member_logits[:, token_slice].T @ weights["members"][class_id, :, :-1]
            )

        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        d_inputs, gru_gradients = self._run.backward(
            d_sorted_states.take(inverse_order, 0)
            .reshape(n_steps, n_lanes, -1)
            .transpose(0, 2, 1)
        )
        d_inputs_by_feature = d_inputs.transpose(1, 0, 2).reshape(-1, n_steps * n_lanes)
        d_embedding = embedding_gradient(
            self._inputs.ravel().astype(np.intp),
            d_inputs_by_feature,
            weights["embedding"],
        )
        return {
            **gru_gradients,
            "embedding": d_embedding,
            "classes": d_class_logits @ self._states,
            "members": d_members,
        }


class _Softmax:
    """An in-place softmax along axis 0 of ``logits``. ``labels`` holds the target row of each column."""

    def __init__(self, logits: np.ndarray, labels: np.ndarray):
        self._right = labels.astype(np.intp) * logits.shape[1] + np.arange(
            logits.shape[1]
        )
        logits -= logits.max(axis=0)
        self._right_logits = logits.take(self._right)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self._right_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        self._odds *= 1 / (self._totals * len(self._totals))
        self._odds.ravel()[self._right] -= 1 / len(self._totals)
        return self._odds


def _pack_into_lanes(lengths: list[int]) -> tuple[list[tuple[int, int]], int, int]:
    """Pack whole documents into balanced lanes. Return each one's (start step, lane), and the step and lane counts."""
    n_lanes = min(MAX_LANES, -(-sum(lengths) // max(lengths)))
    lane_heap = [(0, lane) for lane in range(n_lanes)]
    positions = [(0, 0)] * len(lengths)
    for doc_index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        start, lane = positions[doc_index] = lane_heap[0]
        heapq.heapreplace(lane_heap, (start + lengths[doc_index], lane))
    return positions, max(lane_heap)[0], n_lanes
