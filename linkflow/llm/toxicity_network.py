"""Toxicity classifier: a bidirectional GRU with attention pooling over sliding windows of words.

Each word is represented by its embedding concatenated with the pooled embeddings of its character n-grams, so the
model can recognize unseen forms of a known stem.
A text's score is the maximum over its windows, so only document-level labels are needed (multiple-instance learning).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from linkflow.llm.arrays import (
    lengths_to_offsets,
    expand_segment_indices,
    mix64,
    repeated,
    sigmoid,
)
from linkflow.llm.recurrent import (
    Adam,
    GruForwardPass,
    Weights,
    init_gru_weights,
    init_random_matrix,
    embedding_gradient,
)
from linkflow.llm.texts import WHITESPACE, Spans, find_word_spans

WINDOW_BATCH_SIZE = 512
TEXT_BATCH_SIZE = 128

# A word or character n-gram gets its own embedding if it occurs in at least this many training texts.
MIN_DOC_FREQUENCY = 3
NOISY_OR_EM_STEPS = 60

# A word's character n-gram embeddings are summed, then scaled down if the word is longer than this.
LONG_WORD_BYTES = 16

_SEPARATORS = string.punctuation.encode() + WHITESPACE
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters. Windows of ``window`` words start every ``stride`` words; training runs ``steps`` batches."""

    window: int = 32
    stride: int = 24
    embedding_size: int = 8
    state_size: int = 8
    steps: int = 200
    texts_per_class: int = 12
    learning_rate: float = 0.01
    word_dropout: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window's length, or words would be skipped"
            )


@dataclass(frozen=True)
class ToxicityNetwork:
    """A toxicity classifier with its vocabulary and weights.

    ``vocabulary`` holds the hashes of the features that have their own embedding. All out-of-vocabulary features
    share the last row of the embedding table.
    """

    vocabulary: pd.Index
    weights: Weights
    settings: ToxicitySettings

    @classmethod
    def fit(
        cls, clean: Sequence[bytes], toxic: Sequence[bytes], settings: ToxicitySettings
    ) -> ToxicityNetwork:
        """Train on class-balanced batches. If either class is empty, the model flags nothing as toxic."""
        rng = np.random.default_rng(settings.seed)
        clean, toxic = (
            [text for text in texts if text.translate(_NORMALIZATION_TABLE).strip()]
            for texts in (clean, toxic)
        )
        vocabulary, toxic_probs = _fit_noisy_or(clean, toxic if clean else [])
        network = cls(vocabulary, _init_weights(rng, toxic_probs, settings), settings)
        optimizer = Adam(network.weights, epsilon=1e-4)
        labels = np.repeat([0, 1], settings.texts_per_class)
        for step in range(settings.steps if clean and toxic else 0):
            batch = [
                texts[i]
                for texts in (clean, toxic)
                for i in rng.integers(len(texts), size=len(labels) // 2)
            ]
            windows = SlidingWindows(network._worst_passages(batch), network)
            windows.word_rows[
                rng.random(len(windows.word_rows)) < settings.word_dropout
            ] = len(vocabulary)
            optimizer.step(
                network.gradients(windows, labels),
                settings.learning_rate * (1 - step / settings.steps),
            )
        return network

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 for a text without words."""
        windows = SlidingWindows(texts, self)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.owners, sigmoid(self.logits(windows)))
        return scores

    def logits(self, windows: SlidingWindows) -> np.ndarray:
        vectors = windows.vectors(self.weights)
        logits = np.empty(len(windows.owners))
        for start in range(0, len(logits), WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + WINDOW_BATCH_SIZE)
            logits[batch_slice] = _ForwardPass(
                self.weights, vectors, *windows.grid(batch_slice)
            ).logits
        return logits

    def gradients(self, windows: SlidingWindows, labels: np.ndarray) -> Weights:
        """Compute the gradients of the mean cross-entropy loss, given one label per window."""
        vectors, (word_ids, mask) = windows.vectors(self.weights), windows.grid(
            slice(None)
        )
        forward = _ForwardPass(self.weights, vectors, word_ids, mask)
        d_inputs, gradients = forward.backward(
            ((sigmoid(forward.logits) - labels) / len(labels)).astype(vectors.dtype)
        )
        d_vectors = embedding_gradient(
            word_ids.ravel(),
            d_inputs.transpose(1, 0, 2).reshape(-1, word_ids.size),
            vectors,
        )
        d_words, d_pooled_ngrams = np.split(d_vectors.T, 2)
        d_ngrams = np.repeat(d_pooled_ngrams * windows.scales, windows.lengths, axis=1)
        rows = np.concatenate([windows.word_rows, windows.character_rows])
        embeddings = self.weights["embedding"]
        return {
            **gradients,
            "embedding": embedding_gradient(
                rows, np.hstack([d_words, d_ngrams]), embeddings
            ),
        }

    def _worst_passages(self, texts: Sequence[bytes]) -> list[bytes]:
        windows = SlidingWindows(texts, self)
        sort_order = np.lexsort((self.logits(windows), windows.owners))
        return [
            windows.passage(top_window)
            for top_window in sort_order[np.cumsum(np.bincount(windows.owners)) - 1]
        ]


class SlidingWindows:
    """Overlapping windows over a batch of texts, with the embedding indices of the batch's distinct words."""

    def __init__(self, texts: Sequence[bytes], network: ToxicityNetwork):
        self._size = network.settings.window
        stride = network.settings.stride
        self._words = words = _find_normalized_words(texts)
        self._codes, unique_hashes = pd.factorize(words.hashes)
        representative_indices = np.empty(len(unique_hashes), np.intp)
        representative_indices[self._codes] = np.arange(len(words))
        ngram_hashes, self.lengths = _hash_char_ngrams(words, representative_indices)
        self.scales = np.minimum(1, LONG_WORD_BYTES / self.lengths)
        self.word_rows, self.character_rows = (
            network.vocabulary.get_indexer(hashes) % (len(network.vocabulary) + 1)
            for hashes in (unique_hashes, ngram_hashes)
        )

        extra_window_counts = -(-np.maximum(words.counts - self._size, 0) // stride)
        self.owners, window_indices = expand_segment_indices(
            np.where(words.counts > 0, 1 + extra_window_counts, 0)
        )
        self._starts = words.bounds[self.owners] + window_indices * stride
        self._ends = np.minimum(
            self._starts + self._size, words.bounds[self.owners + 1]
        )

    def vectors(self, weights: Weights) -> np.ndarray:
        """Return the input vector of each distinct word."""
        embeddings = weights["embedding"]
        pooled_ngrams = np.add.reduceat(
            embeddings.take(self.character_rows, axis=0),
            lengths_to_offsets(self.lengths)[:-1],
        )
        pooled_ngrams *= self.scales[:, None]
        return np.hstack([embeddings.take(self.word_rows, axis=0), pooled_ngrams])

    def grid(self, batch_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct-word index at each (time step, window), and a mask that is false for padding."""
        positions = self._starts[batch_slice] + np.arange(self._size)[:, None]
        return (
            self._codes.take(positions, mode="clip"),
            positions < self._ends[batch_slice],
        )

    def passage(self, window_index: int) -> bytes:
        words = self._words
        return words.joined[
            words.starts[self._starts[window_index]] : words.ends[
                self._ends[window_index] - 1
            ]
        ]


class _ForwardPass:
    """Bidirectional GRU forward pass with attention pooling, producing one logit per window."""

    def __init__(
        self,
        weights: Weights,
        vectors: np.ndarray,
        word_ids: np.ndarray,
        mask: np.ndarray,
    ):
        self._weights = weights
        inputs = vectors.take(word_ids, axis=0).transpose(0, 2, 1)
        float_mask = mask.astype(vectors.dtype)
        self._ahead = GruForwardPass(weights, "ahead", inputs, float_mask)
        self._back = GruForwardPass(
            weights, "back", inputs[::-1], np.roll(float_mask[::-1], 1, axis=0)
        )
        self._states = np.concatenate(
            [self._ahead.states, self._back.states[::-1]], axis=1
        )

        # The output layer is linear, so it can be applied to each hidden state before pooling.
        attention_scores, self._verdicts = (
            weights["attention_and_output"] @ self._states
        ).transpose(1, 0, 2)
        attention_scores = np.where(mask, attention_scores, -np.inf)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = (self._attention * self._verdicts).sum(axis=0)
        self.logits = self._pooled + weights["bias"]

    def backward(self, d_logits: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_step_logits = self._attention * d_logits
        d_heads = np.stack(
            [d_step_logits * (self._verdicts - self._pooled), d_step_logits], axis=1
        )
        d_forward_states, d_reverse_states = np.split(
            self._weights["attention_and_output"].T @ d_heads, 2, axis=1
        )
        d_inputs, forward_gradients = self._ahead.backward(d_forward_states)
        d_reverse_inputs, reverse_gradients = self._back.backward(
            d_reverse_states[::-1]
        )
        return d_inputs + d_reverse_inputs[::-1], {
            **forward_gradients,
            **reverse_gradients,
            "attention_and_output": (d_heads @ self._states.transpose(0, 2, 1)).sum(
                axis=0
            ),
            "bias": d_logits.sum(keepdims=True),
        }


def _find_normalized_words(texts: Sequence[bytes]) -> Spans:
    return find_word_spans([text.translate(_NORMALIZATION_TABLE) for text in texts])


def _hash_char_ngrams(
    words: Spans, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram of up to 8 bytes ending at each byte of the selected words. Return hashes and word lengths."""
    lengths = words.ends[word_indices] - words.starts[word_indices]
    segment_ids, offsets = expand_segment_indices(lengths)
    lookback = np.minimum(offsets, 7)
    return (
        mix64(
            words.octets_at(
                words.starts[word_indices][segment_ids] + offsets - lookback,
                lookback + 1,
            )
        ),
        lengths,
    )


def _hash_distinct_inputs(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and character n-gram hashes, deduplicated per text, and the text index of each hash."""
    results = [(np.empty(0, np.uint64), np.empty(0, np.int32))]
    for start in range(0, len(texts), TEXT_BATCH_SIZE):
        words = _find_normalized_words(texts[start : start + TEXT_BATCH_SIZE])
        first_indices = np.flatnonzero(~repeated(words.hashes, words.owners))
        ngram_hashes, lengths = _hash_char_ngrams(words, first_indices)
        hashes = np.concatenate([words.hashes[first_indices], ngram_hashes])
        text_indices = np.concatenate(
            [
                words.owners[first_indices],
                np.repeat(words.owners[first_indices], lengths),
            ],
            dtype=np.int32,
        )
        is_first = ~repeated(hashes, text_indices)
        results.append((hashes[is_first], text_indices[is_first] + start))
    return tuple(map(np.concatenate, zip(*results)))


def _fit_noisy_or(
    clean: Sequence[bytes], toxic: Sequence[bytes]
) -> tuple[pd.Index, np.ndarray]:
    """Build the vocabulary and estimate the probability that each entry makes a text toxic.

    The estimates come from a noisy-OR model fitted by expectation maximization. A network initialized from them
    focuses on the right windows from the first step, whereas a randomly initialized one overfits a small training set.
    """
    hashes, text_indices = _hash_distinct_inputs(toxic)
    unique_hashes, doc_freqs = np.unique(
        np.concatenate([hashes, _hash_distinct_inputs(clean)[0]]), return_counts=True
    )
    vocabulary = pd.Index(unique_hashes[doc_freqs >= MIN_DOC_FREQUENCY])
    doc_freqs = doc_freqs[doc_freqs >= MIN_DOC_FREQUENCY]
    vocab_indices = vocabulary.get_indexer(hashes)
    vocab_indices, text_indices = (
        vocab_indices[vocab_indices >= 0],
        text_indices[vocab_indices >= 0],
    )

    toxic_probs = np.full(len(vocabulary), 1e-3)
    for _ in range(NOISY_OR_EM_STEPS):
        text_probs = 1 - 0.999 * np.exp(
            np.bincount(text_indices, np.log1p(-toxic_probs)[vocab_indices], len(toxic))
        )
        toxic_probs *= np.bincount(
            vocab_indices, (1 / text_probs)[text_indices], len(toxic_probs)
        ) / (doc_freqs + 1)
    return vocabulary, toxic_probs


def _init_weights(
    rng: np.random.Generator, toxic_probs: np.ndarray, settings: ToxicitySettings
) -> Weights:
    """Initialize random weights, with the first embedding dimension set from ``toxic_probs`` to raise the logit."""
    state_size = settings.state_size
    embedding_size = settings.embedding_size
    weights = {
        "embedding": np.zeros((len(toxic_probs) + 1, embedding_size), np.float32),
        **init_gru_weights(rng, "ahead", 2 * embedding_size, state_size),
        **init_gru_weights(rng, "back", 2 * embedding_size, state_size),
        "attention_and_output": 4 * np.abs(init_random_matrix(rng, 2, 2 * state_size)),
        "bias": np.full(1, -3, np.float32),
    }
    weights["embedding"][:-1, 0] = 2 * toxic_probs
    for layer in ("ahead", "back"):
        weights[f"{layer}.input"][:, [0, embedding_size]] = 1
    return weights
