"""Tests for the array helpers against pure Python references."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linkflow.llm.arrays import rolling_hashes, iter_bounded_slices
from linkflow.llm.texts import (
    ByteClass,
    count_character_classes,
    repeated_ngram_mask,
    find_line_spans,
    find_word_spans,
)

BYTE_FRAGMENTS = [
    b"a",
    b"B",
    b"\x00",
    b" ",
    b"\n",
    b"\r",
    b"#",
    "é".encode(),
    b"12345678",
    b"abcdefghi",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_spans_match_split_and_hash_consistently(texts):
    for spans, split in (
        (find_word_spans(texts), bytes.split),
        (find_line_spans(texts), lambda text: text.split(b"\n")),
    ):
        actual = [
            spans.joined[start:end] for start, end in zip(spans.starts, spans.ends)
        ]
        assert actual == [segment for text in texts for segment in split(text)]
        assert spans.counts.tolist() == [len(split(text)) for text in texts]
        assert (
            len(set(actual))
            == len(set(spans.hashes))
            == len(set(zip(actual, spans.hashes)))
        )


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_counts_characters_by_class(texts):
    lines = find_line_spans(texts)
    counts = lines.per_text(count_character_classes(lines))
    assert counts.sum(axis=1).tolist() == [
        len(b"".join(text.split()).decode()) for text in texts
    ]
    assert counts[:, ByteClass.SYMBOL].tolist() == [text.count(b"#") for text in texts]


@given(st.lists(st.lists(st.sampled_from([b"a", b"b"]), max_size=12), max_size=4))
@settings(deadline=None)
def test_repeated_ngrams_are_detected_per_document(documents):
    expected = []
    for words in documents:
        ngrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
        starts = [
            start for start, ngram in enumerate(ngrams) if Counter(ngrams)[ngram] > 1
        ]
        expected += [
            any(start <= position < start + 3 for start in starts)
            for position in range(len(words))
        ]
    assert (
        repeated_ngram_mask(
            find_word_spans([b" ".join(words) for words in documents]), 3
        ).tolist()
        == expected
    )


def test_rolling_hash_is_position_independent():
    hashes = rolling_hashes(np.array([5, 6, 7, 1, 5, 6, 7, 6, 5], np.uint64), 3)
    assert hashes[0] == hashes[4] and len(set(hashes[:7])) == 6


def test_bounded_slices_split_at_limit_and_cover_all_items():
    assert [
        (batch.start, batch.stop)
        for batch in iter_bounded_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    ] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
