"""Test the recurrent networks against reference implementations and numerical gradients."""

from __future__ import annotations

import numpy as np
from pytest import approx

from linkflow.llm.language_network import END_UNIT, LanguageNetwork, BpttWindow
from linkflow.llm.toxicity_network import (
    ToxicityNetwork,
    ToxicitySettings,
    SlidingWindows,
)


def randomize_weights(weights: dict) -> dict:
    rng = np.random.default_rng(1)
    return {name: rng.normal(0, 0.6, weight.shape) for name, weight in weights.items()}


def assert_gradients(weights: dict, gradients: dict, loss_fn) -> None:
    assert gradients.keys() == weights.keys()
    for name, weight in weights.items():
        direction = np.random.default_rng(2).normal(size=weight.shape)
        original = weight.copy()
        losses = []
        for step in (1e-6, -1e-6):
            weight[...] = original + step * direction
            losses.append(loss_fn())
        weight[...] = original
        assert (gradients[name] * direction).sum() == approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        ), name


def make_language_network() -> LanguageNetwork:
    return LanguageNetwork(
        randomize_weights(
            LanguageNetwork.from_frequencies(np.ones((3, 4)), 2, 5, 4, 0).weights
        ),
        window=4,
    )


def reference_log_likelihood(weights: dict, units: np.ndarray) -> float:
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(5), 0.0
    for prev_unit, unit in zip([END_UNIT, *units], units):
        input_proj = (
            weights["gru.input"] @ weights["embedding"][prev_unit]
            + weights["gru.bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights["gru.state"] @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-(input_proj + hidden_proj)[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        total += log_softmax(weights["classes"] @ [*state, 1])[unit // 4]
        total += log_softmax(weights["members"][unit // 4] @ [*state, 1])[unit % 4]
    return total


def test_state_is_carried_across_windows_and_reset_between_documents():
    network = make_language_network()
    rng = np.random.default_rng(3)
    documents = [
        np.append(rng.integers(1, 12, size), END_UNIT).astype(np.uint16)
        for size in (0, 70, 3, 9, 0, 41, 30)
    ]
    expected = [reference_log_likelihood(network.weights, units) for units in documents]
    assert network.log_likelihoods(documents) == approx(expected, rel=1e-5)


def test_language_gradients():
    weights = make_language_network().weights
    rng = np.random.default_rng(4)
    units = rng.integers(0, 12, (7, 6)).astype(np.uint16)
    state = rng.normal(size=(5, 6))
    assert (units[1:-1] == END_UNIT).any()

    def make_window() -> BpttWindow:
        return BpttWindow(weights, units[:-1], units[1:], state)

    assert_gradients(
        weights,
        make_window().gradients(),
        lambda: -make_window().log_probabilities().mean(),
    )


def reference_hidden_states(
    weights: dict, layer: str, vectors: list[np.ndarray]
) -> np.ndarray:
    states = [np.zeros(weights[f"{layer}.state"].shape[1])]
    for vector in vectors:
        input_proj = (
            weights[f"{layer}.input"] @ vector + weights[f"{layer}.bias"][:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights[f"{layer}.state"] @ states[-1]).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-(input_proj + hidden_proj)[:2]))
        states.append(
            (1 - update) * states[-1]
            + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
        )
    return np.array(states[1:])


def test_toxicity_scores_match_per_window_bidirectional_reference():
    texts = [
        b"ab",
        b"cde ab f",
        b"f ab cde ab f",
        b"ab cde f unseen ab cde",
        b"cde f f ab cde ab ab f cde ab",
    ]
    untrained = ToxicityNetwork.fit(
        texts, texts, ToxicitySettings(window=5, stride=3, steps=0)
    )
    network = ToxicityNetwork(
        untrained.vocabulary,
        weights := randomize_weights(untrained.weights),
        untrained.settings,
    )

    def score_window(words: list[bytes]) -> float:
        vectors = [
            SlidingWindows([word], network).vectors(weights)[0] for word in words
        ]
        backward_states = reference_hidden_states(weights, "back", vectors[::-1])[::-1]
        states = np.hstack(
            [reference_hidden_states(weights, "ahead", vectors), backward_states]
        )
        query, output = weights["attention_and_output"]
        pooled = np.average(states, axis=0, weights=np.exp(states @ query))
        return 1 / (1 + np.exp(-pooled @ output - weights["bias"].item()))

    windows = (
        [words[start : start + 5] for start in range(0, max(len(words) - 2, 1), 3)]
        for words in map(bytes.split, texts)
    )
    assert network.scores(texts) == approx(
        [max(map(score_window, text_windows)) for text_windows in windows]
    )


def test_toxicity_gradients():
    texts = [b"ab cde ab f", b"cde", b"f unseen ab", b"ab ab ab ab cde"]
    labels = np.array([1, 0, 0, 1])
    untrained = ToxicityNetwork.fit(
        texts, texts, ToxicitySettings(window=5, stride=3, steps=0)
    )
    network = ToxicityNetwork(
        untrained.vocabulary, randomize_weights(untrained.weights), untrained.settings
    )
    windows = SlidingWindows(texts, network)

    def compute_loss() -> float:
        logits = network.logits(windows)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    assert_gradients(network.weights, network.gradients(windows, labels), compute_loss)
    assert network.scores(texts) == approx(
        [network.scores([text])[0] for text in texts]
    )


def test_windows_overlap_and_cover_every_word():
    network = ToxicityNetwork.fit([], [], ToxicitySettings(window=4, stride=3))
    windows = SlidingWindows([b"a b c d e f g h", b"", b"I, j!", b"k l m n"], network)
    assert list(map(windows.passage, range(5))) == [
        b"a b c d",
        b"d e f g",
        b"g h",
        b"i  j",
        b"k l m n",
    ]
    assert windows.owners.tolist() == [0, 0, 0, 2, 3]
