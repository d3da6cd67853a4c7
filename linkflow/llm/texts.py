"""Vectorized splitting and hashing of words and lines in UTF-8 texts, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property

import numpy as np

from linkflow.llm.arrays import (
    lengths_to_offsets,
    range_coverage_mask,
    expand_segment_indices,
    mix64,
    count_remaining_in_segment,
    repeated,
    rolling_hashes,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"


class ByteClass(IntEnum):
    """UTF-8 byte classes. A non-ASCII character is one ``FOREIGN`` lead byte followed by ``CONTINUATION`` bytes."""

    LOWER, UPPER, DIGIT, SYMBOL, STOP, OTHER, FOREIGN, SPACE, CONTINUATION = range(9)


_BYTES_BY_CLASS = {
    ByteClass.LOWER: string.ascii_lowercase.encode(),
    ByteClass.UPPER: string.ascii_uppercase.encode(),
    ByteClass.DIGIT: string.digits.encode(),
    ByteClass.SYMBOL: SYMBOLS,
    ByteClass.STOP: b".,",
    ByteClass.FOREIGN: range(0xC0, 0x100),
    ByteClass.SPACE: WHITESPACE,
    ByteClass.CONTINUATION: range(0x80, 0xC0),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            byte_class
            for byte_class, members in _BYTES_BY_CLASS.items()
            if byte in members
        ),
        ByteClass.OTHER,
    )
    for byte in range(256)
)
_IS_WORD_BYTE = bytes(byte not in WHITESPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges over a batch of texts. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``.

    ``joined`` holds the concatenated texts, each terminated by a newline.
    """

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full contents, computed in 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = mix64(self.octets_at(self.starts, lengths)) + lengths.astype(np.uint64)

        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        span_indices, block_indices = expand_segment_indices(extra_block_counts)
        positions = self.starts[long_spans][span_indices] + 8 * (block_indices + 1)
        blocks = self.octets_at(
            positions, self.ends[long_spans][span_indices] - positions
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks + mix64(block_indices)),
            lengths_to_offsets(extra_block_counts)[:-1],
        )
        return mix64(hashes)

    def octets_at(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``min(length, 8)`` bytes at each position as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=(1,)
        )
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.joined, np.uint8)[positions].astype(np.int64)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span ``values`` by text."""
        return segment_sums(values, self.bounds)


def find_word_spans(texts: Sequence[bytes]) -> Spans:
    """Split texts on ASCII whitespace and return the word spans."""
    joined, offsets = _join_texts(texts)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(joined.translate(_IS_WORD_BYTE), bool), prepend=False)
    )
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return Spans(joined, starts, ends, np.searchsorted(starts, offsets))


def find_line_spans(texts: Sequence[bytes]) -> Spans:
    """Split texts on newlines and return the line spans, including blank lines. An empty text is one blank line."""
    joined, offsets = _join_texts(texts)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    return Spans(joined, starts, ends, np.searchsorted(starts, offsets))


def count_character_classes(lines: Spans) -> np.ndarray:
    """Count each line's characters by :class:`ByteClass`, excluding ``SPACE`` and ``CONTINUATION``."""
    bin_indices = np.repeat(
        np.arange(len(lines)) * len(ByteClass), lines.ends - lines.starts + 1
    )
    bin_indices += np.frombuffer(lines.joined.translate(_BYTE_CLASS_TABLE), np.uint8)
    return np.bincount(bin_indices, minlength=len(lines) * len(ByteClass)).reshape(
        -1, len(ByteClass)
    )[:, : ByteClass.SPACE]


def repeated_ngram_mask(words: Spans, ngram_size: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts = np.flatnonzero(count_remaining_in_segment(words.bounds) >= ngram_size)
    starts = starts[
        repeated(
            rolling_hashes(words.hashes, ngram_size)[starts],
            words.owners[starts],
            first_too=True,
        )
    ]
    return range_coverage_mask(starts, starts + ngram_size, len(words))


def _join_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    return b"\n".join([*texts, b""]), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )
