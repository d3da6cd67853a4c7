"""A gated recurrent unit (GRU) layer (Cho et al., 2014) with backpropagation, and the Adam optimizer.

Sequences are processed in batches. Arrays have shape (step, feature, batch), so that each gate of a time step
is one contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_random_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)


def init_gru_weights(
    rng: np.random.Generator, layer: str, input_size: int, hidden_size: int
) -> Weights:
    """Initialize a GRU layer's weights. Rows are stacked in the order update gate, reset gate, candidate state."""
    return {
        f"{layer}.input": init_random_matrix(rng, 3 * hidden_size, input_size),
        f"{layer}.state": init_random_matrix(rng, 3 * hidden_size, hidden_size),
        f"{layer}.bias": np.zeros((3 * hidden_size, 1), np.float32),
    }


class GruForwardPass:
    """A forward pass over ``inputs`` that computes ``states``. A 0 in the ``keep`` mask resets the state at that step."""

    def __init__(
        self,
        weights: Weights,
        layer: str,
        inputs: np.ndarray,
        keep: np.ndarray,
        state: np.ndarray | None = None,
    ):
        self._weights = weights
        self._layer = layer
        self._inputs = inputs
        self._keep = keep
        recurrent_weights = weights[f"{layer}.state"]
        (n_steps, _, batch_size), hidden_size = inputs.shape, recurrent_weights.shape[1]
        self._gates = weights[f"{layer}.input"] @ inputs
        self._gates += weights[f"{layer}.bias"]
        self.states, self._before, self._recalled = np.empty(
            (3, n_steps, hidden_size, batch_size), inputs.dtype
        )
        state = (
            np.zeros((hidden_size, batch_size), inputs.dtype)
            if state is None
            else state
        )

        for gates, mask, prev_state, gated_projection, next_state in zip(
            self._gates, keep, self._before, self._recalled, self.states
        ):
            np.multiply(state, mask, out=prev_state)
            state_projection = recurrent_weights @ prev_state
            sigmoid_gates = gates[: 2 * hidden_size]
            candidate = gates[2 * hidden_size :]
            sigmoid_gates += state_projection[: 2 * hidden_size]
            _sigmoid_in_place(sigmoid_gates)
            candidate += np.multiply(
                sigmoid_gates[hidden_size:],
                state_projection[2 * hidden_size :],
                out=gated_projection,
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(candidate, prev_state, out=next_state)
            state *= sigmoid_gates[:hidden_size]
            state += prev_state

    def backward(self, d_states: np.ndarray) -> tuple[np.ndarray, Weights]:
        """Return the input and weight gradients. Backpropagation is truncated at the first step of this pass."""
        layer, (n_steps, hidden_size, batch_size) = self._layer, self.states.shape
        recurrent_weights = self._weights[f"{layer}.state"]
        d_gates = np.empty_like(self._gates)
        d_recurrent_weights = np.zeros_like(recurrent_weights)
        d_state = np.zeros((hidden_size, batch_size), d_gates.dtype)
        for step in reversed(range(n_steps)):
            update, reset, candidate = self._gates[step].reshape(
                3, hidden_size, batch_size
            )
            d_update, d_reset, d_candidate = d_gates[step].reshape(
                3, hidden_size, batch_size
            )
            d_state += d_states[step]
            d_candidate_output = d_state * update
            d_state -= d_candidate_output
            np.multiply(d_candidate_output, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, self.states[step] - self._before[step], out=d_update)
            np.multiply(d_candidate * self._recalled[step], 1 - reset, out=d_reset)

            d_state_projection = d_gates[step].copy()
            d_state_projection[2 * hidden_size :] *= reset
            d_recurrent_weights += d_state_projection @ self._before[step].T
            d_state += recurrent_weights.T @ d_state_projection
            d_state *= self._keep[step]
        return self._weights[f"{layer}.input"].T @ d_gates, {
            f"{layer}.input": (d_gates @ self._inputs.transpose(0, 2, 1)).sum(axis=0),
            f"{layer}.state": d_recurrent_weights,
            f"{layer}.bias": d_gates.sum(axis=0).sum(axis=1, keepdims=True),
        }


def embedding_gradient(
    indices: np.ndarray, d_vectors: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return an embedding table's gradient, given the (feature, lookup) gradient of the vectors at ``indices``."""
    return np.stack(
        [np.bincount(indices, d_feature, len(table)) for d_feature in d_vectors], axis=1
    ).astype(table.dtype)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Weights, epsilon: float = 1e-8):
        self._weights = weights
        self._epsilon = epsilon
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._epsilon)
            )


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
