"""Tokenization that exactly matches a ``tokenizers`` definition, with a ``tiktoken`` fast path for byte-level BPE."""

from __future__ import annotations

import functools
import importlib.util
import json
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linkflow.llm.arrays import lengths_to_offsets

ID_BYTES = 4

Encoder = Callable[[Sequence[bytes]], list[bytes]]

# Pre-tokenization regex that byte-level BPE applies before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex always splits at a space followed by non-whitespace. The bytes excluded here may start whitespace or a
# special token, so a space followed by any other byte is a safe word boundary.
_IS_WORD_START = bytes(
    byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)
)

# Matches a short word in an alphabetic script, including its leading space.
_SIMPLE_WORD_PATTERN = r"^ [^\x00-\x20<\xc2\xe0-\xff][^<\xe0-\xff]{0,63}$"


@functools.lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Build an encoder from tokenizer JSON that maps UTF-8 texts to token ids packed as little-endian uint32.

    No special tokens are added, and truncation and padding are disabled. Invalid UTF-8 is decoded as U+FFFD.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[bytes]) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts)
        return [
            pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in decoded
        ]

    ranks = (
        _extract_merge_ranks(json.loads(definition))
        if importlib.util.find_spec("tiktoken")
        else None
    )
    return encode if ranks is None else _WordEncoder(ranks, encode)


def pack_ids(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class _WordEncoder:
    """Encodes each distinct word once per batch, so larger batches are more efficient.

    Simple words are encoded by ``tiktoken`` with the same vocabulary, which is much faster. All other words fall back
    to the original tokenizer, because the two libraries may use different Unicode versions.
    """

    def __init__(self, ranks: dict[bytes, int], fallback_encoder: Encoder):
        import tiktoken

        self._encode_exactly = fallback_encoder
        self._merger = tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        texts = [text.decode(errors="replace").encode() for text in texts]
        joined = b"".join([*texts, b"  "])
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.frombuffer(joined, np.uint8)[:-1] == ord(" ")
        is_boundary &= np.frombuffer(joined.translate(_IS_WORD_START), bool)[1:]
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = _slice_buffer(joined, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        ids_by_text = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), ids
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        simple_words = words.filter(is_simple)
        offsets = lengths_to_offsets(pc.binary_length(simple_words).to_numpy())
        text = simple_words.buffers()[2][: offsets[-1]].to_pybytes().decode()
        ids = self._merger.encode_to_numpy(text, disallowed_special=())
        simple_ids = _slice_buffer(
            pack_ids(ids),
            ID_BYTES
            * np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

        fallback_ids = pa.array(
            self._encode_exactly(words.filter(~is_simple).to_pylist()), simple_ids.type
        )
        input_order = (
            np.where(
                is_simple,
                np.cumsum(is_simple),
                len(simple_words) + np.cumsum(~is_simple),
            )
            - 1
        )
        return pa.concat_arrays([simple_ids, fallback_ids]).take(input_order)


def _slice_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``data`` split at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch(r"<\S+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None

    # Byte-level vocabularies represent printable bytes as themselves and map the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
    vocabulary = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    merged_ids = [vocabulary[token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= vocabulary.keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.__getitem__, token)): vocabulary[token]
        for token in [*char_to_byte, *merged_tokens]
    }
