"""SentencePiece BPE vocabulary parsing and exact word encoding by backtracking.

BPE starts from characters and repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first.
A sequence of pieces is the BPE encoding if and only if re-encoding each adjacent pair from its characters reproduces
that pair. The encoding can therefore be built left to right: try the longest piece first and backtrack when none is
valid. Failed positions are memoized and never retried, which keeps the running time linear in the word length.
"""

from __future__ import annotations

import functools
import itertools
import math
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import IntEnum

import ahocorasick

SPACE_MARKER = "▁"
PAIR_CACHE_SIZE = 2**17

# Protobuf field numbers and enum values used in a model file.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


@dataclass(frozen=True)
class SentencePieceModel:
    """Piece types, scores and ``surfaces`` (decoded bytes with plain spaces), indexed by piece id."""

    kinds: tuple[PieceType, ...]
    scores: tuple[float, ...]
    surfaces: tuple[bytes, ...]
    adds_space: bool

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a ``.model`` file. The model must be BPE with byte fallback and must not normalize text."""
        fields = list(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        kinds = tuple(
            PieceType(piece.get(_PIECE_KIND, PieceType.NORMAL)) for piece in pieces
        )
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError("the model is not BPE with byte fallback")
        if (
            normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP)
            or normalizer.get(_TRIM_SPACES, True)
        ):
            raise ValueError("the model normalizes its texts")
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "the model does not mark spaces at the start of its pieces"
            )
        if {PieceType.USER_DEFINED, PieceType.UNUSED}.intersection(kinds):
            raise ValueError("the model has user-defined or unused pieces")

        def decode_piece(text: bytes, kind: PieceType) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([int(text.strip(b"<>"), 16)])
            if kind == PieceType.UNKNOWN:
                return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            return (
                text.replace(SPACE_MARKER.encode(), b" ")
                if kind == PieceType.NORMAL
                else b""
            )

        return cls(
            kinds=kinds,
            scores=tuple(
                struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))[0]
                for piece in pieces
            ),
            surfaces=tuple(
                decode_piece(piece[_PIECE_TEXT], kind)
                for piece, kind in zip(pieces, kinds)
            ),
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
        )

    def ids_of(self, piece_type: PieceType) -> dict[bytes, int]:
        """Return a surface-to-id mapping for the pieces of the given type."""
        return {
            self.surfaces[piece_id]: piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == piece_type
        }


class BacktrackingEncoder:
    """Splits words into BPE pieces using the given piece ``scores``. Any single character is a valid piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._fits = functools.lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        # Aho-Corasick reports match end positions, so match on reversed strings to get start positions.
        self._backwards = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in scores:
            self._backwards.add_word(piece[::-1])
        self._backwards.make_automaton()
        self._next_shorter = {
            piece: next(
                piece[:end]
                for end in range(len(piece) - 1, -1, -1)
                if end < 2 or piece[:end] in scores
            )
            for piece in scores
        }

    def split(self, word: str) -> list[str]:
        longest_match = [1] * len(word)
        for end, length in self._backwards.iter(word[::-1]):
            if length > longest_match[~end]:
                longest_match[~end] = length

        pieces = [""]
        pos = 0
        failed_bitmap = bytearray(len(word) // 8 + 1)
        while pos < len(word):
            piece = word[pos : pos + longest_match[pos]]
            while piece:
                end = pos + len(piece)
                if not failed_bitmap[end >> 3] >> (end & 7) & 1 and self._fits(
                    pieces[-1], piece
                ):
                    pieces.append(piece)
                    pos = end
                    break
                piece = self._next_shorter.get(piece, "")
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                pos -= len(pieces.pop())
        return pieces[1:]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE-encoding ``left + right`` reproduces both pieces. ``left`` is empty at a word's start."""
        symbols = list(left + right)
        while True:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in itertools.pairwise(symbols)
            ]
            best_score = max(scores, default=-math.inf)
            if best_score == -math.inf:
                return symbols == ([left, right] if left else [right])
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = iter(message)

    def read_varint() -> int:
        value = 0
        for i, byte in enumerate(stream):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                break
        return value

    while tag := read_varint():
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (1, 2, 5):
            yield field_number, bytes(
                itertools.islice(stream, {1: 8, 5: 4}.get(wire_type) or read_varint())
            )
        else:
            raise ValueError("the file is no SentencePiece model")
