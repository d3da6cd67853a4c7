"""Encode a corpus to SentencePiece token ids and decode it again, matching the output of that library.

Each direction is a single pass with no shuffle. A task splits its texts into spans wherever two adjacent bytes never
occur together in a piece, since no merge can cross such a boundary. It encodes each distinct span once
(:mod:`.piece_model`) and concatenates the results.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, struct

from linkflow.llm.arrays import lengths_to_offsets, iter_bounded_slices
from linkflow.llm.documents import with_struct_fields
from linkflow.llm.piece_model import (
    SPACE_MARKER,
    BacktrackingEncoder,
    PieceType,
    SentencePieceModel,
)
from linkflow.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    per_text,
    to_binary_column,
    ship_package,
)
from linkflow.sources.locations import StoragePath

# Limits for each worker's LRU cache of encoded spans: the number of entries and the longest span to cache.
SPAN_CACHE_SIZE = 2**18
MAX_CACHED_SPAN_BYTES = 64

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, without BOS or EOS. ``model_path`` can be any path that Spark can read.

    ``with_decoded`` also adds ``decoded`` in the same pass, as :func:`decode_documents` would. It equals the input
    text, except that U+2581 becomes a space and each invalid UTF-8 byte becomes U+FFFD.

    A null or empty text has no ids, and texts are never truncated. Returns one row per input row, so empty input
    gives empty output.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model_path)

    def encode(texts: list[bytes]) -> Columns:
        codec = _load_codec(broadcast_model.value)
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids) if with_decoded else None}

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return with_struct_fields(docs, per_text(docs.sparkSession, encode, schema))


def decode_documents(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` to text and add it as ``decoded``.

    A null or empty array decodes to an empty string. Control ids are skipped, a null or out-of-vocabulary id decodes
    as the unknown piece, and each byte piece that is not part of valid UTF-8 becomes U+FFFD.
    """
    ship_package(df.sparkSession)
    broadcast_model = _broadcast_model(df.sparkSession, model_path)

    def decode(ids: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(ids.value_lengths().to_numpy(), CHUNK_BYTES)
        return pa.array(
            [
                text
                for chunk in chunks
                for text in _load_codec(broadcast_model.value).decode(ids[chunk])
            ],
            pa.string(),
        )

    decoded = arrow_udf(decode, "string")(coalesce("ids", array()).cast("array<long>"))
    return with_struct_fields(df, struct(decoded.alias("decoded")))


class SentencePieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, model: SentencePieceModel):
        vocab = model.ids_of(PieceType.NORMAL)
        self._prefix = " " if model.adds_space else ""
        self._kinds = np.array(model.kinds, np.int8)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.kinds.index(PieceType.UNKNOWN)
        self._piece_ids = {
            piece.decode(): np.int32(token_id).tobytes()
            for piece, token_id in vocab.items()
        }
        self._byte_ids = {
            byte: np.int32(token_id).tobytes()
            for (byte,), token_id in model.ids_of(PieceType.BYTE).items()
        }
        self._backtracker = BacktrackingEncoder(
            {
                piece.decode(): model.scores[token_id]
                for piece, token_id in vocab.items()
            }
        )
        self._remembered_ids = functools.lru_cache(SPAN_CACHE_SIZE)(self._ids)

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in vocab for pair in itertools.pairwise(piece)}:
            can_split[pair] = False
        self._is_cut = can_split.ravel()

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        normalized = [
            text
            and (self._prefix + _decode_utf8_lossy(text))
            .replace(SPACE_MARKER, " ")
            .encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)

        spans = to_binary_column(data, span_offsets[:-1]).dictionary_encode()
        packed_ids = [
            (
                self._remembered_ids(span)
                if len(span) <= MAX_CACHED_SPAN_BYTES
                else self._ids(span)
            )
            for span in spans.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        distinct_span_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, packed_ids))) // ids.itemsize, ids
        )
        span_ids = distinct_span_ids.take(spans.indices)
        return pa.ListArray.from_arrays(
            span_ids.offsets.take(np.searchsorted(span_offsets, text_offsets)),
            span_ids.values,
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        text_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        piece_types = np.append(self._kinds[ids], np.int8(PieceType.NORMAL))
        is_control = piece_types == PieceType.CONTROL

        # A UTF-8 character cannot span a control id, so decode the bytes on each side separately.
        segment_offsets = np.union1d(text_offsets, np.flatnonzero(is_control))
        surfaces = pa.ListArray.from_arrays(segment_offsets, self._surfaces.take(ids))
        segments = list(
            map(
                _decode_utf8_lossy,
                pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist(),
            )
        )
        texts = (
            "".join(segments[start:end])
            for start, end in itertools.pairwise(
                np.searchsorted(segment_offsets, text_offsets)
            )
        )

        # Strip the dummy prefix space from the first non-control piece, unless it is a byte or unknown piece.
        non_control = np.flatnonzero(~is_control)
        has_prefix = (
            piece_types[non_control[np.searchsorted(non_control, text_offsets[:-1])]]
            == PieceType.NORMAL
        )
        return [
            text.removeprefix(self._prefix) if is_prefixed else text
            for text, is_prefixed in zip(texts, has_prefix)
        ]

    def _ids(self, span: bytes) -> bytes:
        pieces = self._backtracker.split(span.decode())
        return b"".join(
            [self._piece_ids.get(piece) or self._spelled_out(piece) for piece in pieces]
        )

    def _spelled_out(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", text.decode(errors="surrogateescape"))


@functools.lru_cache(maxsize=1)
def _load_codec(content: bytes) -> SentencePieceCodec:
    return SentencePieceCodec(SentencePieceModel.parse(content))


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    content = StoragePath(spark, model_path).read_bytes()
    # Validate on the driver so that an unusable model fails fast instead of in every task.
    SentencePieceModel.parse(content)
    return spark.sparkContext.broadcast(content)
