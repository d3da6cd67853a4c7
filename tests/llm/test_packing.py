"""Test token ids against the reference tokenizer and sequence packing with an exact round trip."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from linkflow.llm.packing import (
    PackingRules,
    split_into_pieces,
    pack_documents,
    assign_pieces_to_sequences,
)
from linkflow.llm.tokenization import load_encoder, pack_ids
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

END, PAD = 1, 77_777
TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DEFINITION = Path(TOKENIZER_FILE).read_text()
TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sé漢😀1²<!\x00",
    " ",
    " ",
    "'ll",
    "the",
    "<|endoftext|>",
    "a" * 70,
]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
        ).map("".join)
    )
)
@settings(max_examples=1500, deadline=None)
def test_token_ids_match_reference_tokenizer(texts):
    assert load_encoder(DEFINITION)([text.encode() for text in texts]) == [
        pack_ids(ids_of(text)) for text in texts
    ]


def test_all_one_and_two_byte_characters_match_reference_tokenizer():
    text = " ".join(
        f"{chr(code_point)}'s a{chr(code_point)}1{chr(code_point) * 3}."
        for code_point in range(0x800)
    )
    assert load_encoder(DEFINITION)([text.encode()]) == [pack_ids(ids_of(text))]


def test_other_tokenizer_types_fall_back_to_library():
    tokenizer_path = Path(TOKENIZER_FILE).with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode("Some  WORDS here", add_special_tokens=False)
        .ids
    )
    assert load_encoder(tokenizer_path.read_text())([b"Some  WORDS here"]) == [
        pack_ids(expected)
    ]


def test_pieces_fit_their_slots_for_every_document_length():
    rules = PackingRules()
    for n_ids in range(1, 4200):
        lengths = rules.piece_lengths(n_ids)
        assert sum(lengths) == n_ids and len(lengths) <= n_ids // 2048 + 4
        assert all(
            length <= 2048 // 12 or 0 <= 2048 // (2048 // length) - length <= 32
            for length in lengths
        )
    assert PackingRules(max_slack=2048).piece_lengths(3500) == [2048, 1452]


def test_packing_round_trips_every_document(spark, either_plan):
    rng = random.Random(1)
    rules = PackingRules(capacity=512, max_slack=8)
    rows = [row for row in make_edge_case_documents() if row[0] != -8]
    rows += [
        (doc_id, generate_text(doc_id, rng.randrange(400))) for doc_id in range(10, 300)
    ]
    token_counts, n_padding = Counter(), 0
    sequences = pack_documents(
        add_conflicting_columns(create_docs_df(spark, rows)),
        TOKENIZER_FILE,
        END,
        PAD,
        rules,
    ).collect()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == n_tokens
            token_counts.update(
                (piece.doc_id, piece.start + pos, ids[n_tokens + pos])
                for pos in range(piece.length)
            )
            n_tokens += piece.length
        assert n_tokens == sequence.n_tokens <= 512
        assert ids[n_tokens:] == [PAD] * (
            0 if n_tokens.bit_count() == 1 else 512 - n_tokens
        )
        n_padding += len(ids) - n_tokens
    assert token_counts == Counter(
        (doc_id, pos, token)
        for doc_id, text in rows
        for pos, token in enumerate([*ids_of(text), END])
    )
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert n_padding < 0.03 * token_counts.total()


def test_piece_count_matches_size_class_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(2)
    rules = PackingRules(capacity=120, classes=6)
    pieces_df = create_df(
        spark,
        [(doc_id, 0, rng.randint(1, 120)) for doc_id in range(5000)],
        "doc_id long, start long, length long",
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, rules)
    pieces_by_sequence = defaultdict(list)
    for row in assigned_df.collect():
        pieces_by_sequence[row.sequence_id].append(row)
    underfilled_counts = Counter()
    for pieces in pieces_by_sequence.values():
        (size_class,) = {min(120 // row.length, 6) for row in pieces}
        assert sum(row.length for row in pieces) <= 120
        underfilled_counts[size_class] += size_class < 6 and len(pieces) != size_class
    assert max(underfilled_counts.values()) <= 1
    assert collect_sorted_rows(
        assign_pieces_to_sequences(pieces_df.repartition(7), rules)
    ) == collect_sorted_rows(assigned_df)


def test_sequence_assignment_preserves_extra_columns(spark):
    pieces_df = add_conflicting_columns(
        create_df(spark, [(1,)], "doc_id long"), "offset"
    ).withColumnRenamed("length", "name")
    assigned_df = assign_pieces_to_sequences(pieces_df.selectExpr("*", "5 AS length"))
    (row,) = assigned_df.drop("length").withColumnRenamed("name", "length").collect()
    assert (row.sequence_id, row.offset) == (0, 0)
    assert_conflicting_columns_preserved([row])


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="fits no sequence"):
        assign_pieces_to_sequences(
            create_df(spark, [(1, 0, 2049)], "doc_id long, start long, length long")
        )


def test_very_long_word_and_empty_table(spark):
    pieces = (
        split_into_pieces(
            create_docs_df(spark, [(1, "x" * 1_200_000)]), TOKENIZER_FILE, END
        )
        .orderBy("start")
        .collect()
    )
    assert b"".join(piece.ids for piece in pieces) == pack_ids(
        [*ids_of("x" * 1_200_000), END]
    )
    assert (
        pack_documents(create_docs_df(spark, []), TOKENIZER_FILE, END, PAD).count() == 0
    )


def test_sequence_assignment_matches_sequential_harmonic_packing(spark):
    rng = random.Random(2)
    rules = PackingRules(capacity=120, classes=6)
    # Use low-cardinality document ids and lengths so that many pieces differ only by checksum.
    rows = [
        (rng.randrange(5), 0, rng.randint(1, 120), checksum) for checksum in range(1500)
    ]
    pieces_df = create_df(
        spark, rows, "doc_id long, start long, length long, ids_crc32 long"
    )
    ordered_pieces = pieces_df.orderBy(
        xxhash64("doc_id", "start", "length"), F.hash("length", "ids_crc32")
    ).collect()

    sequences, loads = defaultdict(list), Counter()
    for piece in ordered_pieces:
        k = min(120 // piece.length, 6)
        # A sequence holds k pieces. The last class starts a new sequence every 101 tokens, as its pieces have at most 20.
        sequences[k, loads[k] // (k if k < 6 else 101)].append(piece)
        loads[k] += 1 if k < 6 else piece.length
    expected = [
        (
            piece.ids_crc32,
            sequence_id,
            sum(prev_piece.length for prev_piece in pieces[:pos]),
        )
        for sequence_id, (_, pieces) in enumerate(sorted(sequences.items()))
        for pos, piece in enumerate(pieces)
    ]
    assigned_df = assign_pieces_to_sequences(pieces_df.repartition(7), rules)
    assert collect_sorted_rows(
        assigned_df.select("ids_crc32", "sequence_id", "offset")
    ) == sorted(expected)
