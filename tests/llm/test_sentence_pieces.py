"""Test encoding and decoding against the sentencepiece library, and backtracking against naive BPE merging."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from linkflow.llm import queries
from linkflow.llm.piece_model import BacktrackingEncoder, SentencePieceModel
from linkflow.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_documents,
    encode_documents,
)
from linkflow.llm.tables import DOCUMENTS
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_documents,
    get_executed_plan,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_NAME)
MODEL_BYTES = Path(MODEL_FILE).read_bytes()
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_proto=MODEL_BYTES)


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(SentencePieceModel.parse(MODEL_BYTES))


def merged(word: str, scores: dict[str, int]) -> list[str]:
    symbols = list(word)
    while pairs := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(itertools.pairwise(symbols))
        if a + b in scores
    ]:
        pos = min(pairs)[1]
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    return symbols


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_backtracking_matches_naive_bpe_for_random_scores():
    # The synthetic vocabularies include tied scores and pieces that no merge can produce.
    rng = random.Random(1)
    for _ in range(150):
        scores = {
            "".join(rng.choices("abc", k=rng.randint(2, 5))): rng.randrange(8)
            for _ in range(60)
        }
        encoder = BacktrackingEncoder(scores)
        for word in ("".join(rng.choices("aaabbc", k=length)) for length in range(40)):
            assert encoder.split(word) == merged(word, scores)


def test_encoding_matches_library_for_single_and_concatenated_pieces(codec):
    rng = random.Random(2)
    pieces = [
        REFERENCE_PROCESSOR.id_to_piece(piece_id)
        for piece_id in range(len(REFERENCE_PROCESSOR))
    ]
    texts = pieces + ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        f"a{fragment * n_repeats}b"
        for fragment in (" ", "=", "-", "\r\n", "ab", " *")
        for n_repeats in range(70)
    ]
    assert codec.encode(
        [text.encode() for text in texts]
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text().map(str.encode)
        | st.binary()
        | st.text(" ▁\n\0te<s>é").map(str.encode),
        max_size=5,
    )
)
def test_round_trip_matches_library_for_arbitrary_bytes(codec, texts):
    ids = codec.encode(texts)
    assert ids.to_pylist() == [REFERENCE_PROCESSOR.encode(text) for text in texts]
    assert codec.decode(ids) == [
        REFERENCE_PROCESSOR.decode(id_list) if id_list else ""
        for id_list in ids.to_pylist()
    ]


def test_decoding_matches_library_for_random_ids(codec):
    rng = random.Random(3)
    special_ids = [
        0,
        1,
        2,
        *map(
            REFERENCE_PROCESSOR.piece_to_id,
            "▁ ▁▁ ▁the <0x20> <0xE2> <0x96> <0x81> <0xC3>".split(),
        ),
    ]
    id_pools = [special_ids, special_ids, range(259), range(len(REFERENCE_PROCESSOR))]
    id_lists = [
        [rng.choice(rng.choice(id_pools)) for _ in range(rng.randint(1, 7))]
        for _ in range(20_000)
    ]
    assert codec.decode(pa.array(id_lists)) == REFERENCE_PROCESSOR.decode(id_lists)


def test_supports_model_without_dummy_prefix_and_rejects_unsupported_models():
    # Build model variants by appending protobuf fields, since later fields override earlier ones.
    no_prefix, trimming, unigram = (
        MODEL_BYTES + bytes.fromhex(field)
        for field in ("1a021800", "1a022001", "12021801")
    )
    codec = SentencePieceCodec(SentencePieceModel.parse(no_prefix))
    texts = ["the cat", " the cat"]
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == sentencepiece.SentencePieceProcessor(
        model_proto=no_prefix
    ).encode(texts)
    assert codec.decode(ids) == texts
    for model_bytes in (trimming, unigram, b'{"json": true}'):
        with pytest.raises(ValueError, match="model"):
            SentencePieceModel.parse(model_bytes)


def test_round_trip_query_matches_library(spark, small_data):
    docs = pq.read_table(DOCUMENTS.path_in(small_data)).to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_PROCESSOR.decode(ids)),
        )
        for doc_id, ids in zip(docs["doc_id"], REFERENCE_PROCESSOR.encode(docs["text"]))
    ]
    assert collect_sorted_rows(queries.piece_round_trip(spark, small_data)) == sorted(
        expected
    )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    docs = add_conflicting_columns(
        create_docs_df(spark, make_edge_case_documents()), "ids", "decoded"
    )
    result_df = decode_documents(encode_documents(docs, MODEL_FILE), MODEL_FILE)
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_documents()
    )
    assert all(
        row.decoded == (row.text or "")
        and row.ids == REFERENCE_PROCESSOR.encode(row.decoded)
        for row in rows
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert_conflicting_columns_preserved(rows)


def test_null_and_out_of_range_ids_and_empty_tables(spark):
    ids_df = create_df(
        spark,
        [(1, None), (2, []), (3, [None]), (4, [1, 2**40, -1, 2])],
        "doc_id long, ids array<long>",
    )
    assert collect_sorted_rows(decode_documents(ids_df, MODEL_FILE).drop("ids")) == [
        (1, ""),
        (2, ""),
        (3, " ⁇ "),
        (4, " ⁇  ⁇ "),
    ]
    assert (
        collect_sorted_rows(
            encode_documents(create_docs_df(spark, []), MODEL_FILE, with_decoded=True)
        )
        == []
    )
    assert collect_sorted_rows(
        encode_documents(
            create_docs_df(spark, [(1, None)]), MODEL_FILE, with_decoded=True
        )
    ) == [(1, None, [], "")]
