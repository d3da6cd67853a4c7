"""Test contamination detection against injected benchmark items and a brute-force comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest
import xxhash
from pytest import approx

from linkflow.llm import decontamination
from linkflow.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    flag_contamination,
    with_fingerprint,
)
from linkflow.llm.tables import BENCHMARK
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    generate_words,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df


def bitwise_majority(hashes) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


@cache
def simhash(words: tuple[str, ...]) -> int:
    return bitwise_majority(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    )


def similarity(left: list[str], right: list[str]) -> float:
    def weigh_shingles(words: list[str]) -> Counter:
        shingles = Counter(
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        )
        return Counter(
            {shingle: count * len(shingle) for shingle, count in shingles.items()}
        )

    return (
        2
        * (weigh_shingles(left) & weigh_shingles(right)).total()
        / (weigh_shingles(left).total() + weigh_shingles(right).total())
    )


def best_match_similarity(words: list[str], item: list[str], radius: int) -> float:
    width, _ = max(
        length_class
        for length_class in decontamination.LENGTH_CLASSES
        if sum(length_class) - 1 <= len(item)
    )
    match_starts = {
        start - offset
        for start in range(len(words) - width + 1)
        for offset in range(len(item) - width + 1)
        if (
            simhash(tuple(words[start:][:width]))
            ^ simhash(tuple(item[offset:][:width]))
        ).bit_count()
        <= radius
    }
    return max(
        (
            similarity(words[max(start, 0) : start + len(item)], item)
            for start in match_starts
        ),
        default=0,
    )


def leaks(
    spark, texts: list, items: list, rules: ContaminationRules = ContaminationRules()
) -> dict:
    flagged_rows = flag_contamination(
        create_docs_df(spark, texts), create_df(spark, items, BENCHMARK.schema), rules
    ).collect()
    assert all(row.contaminated == bool(row.leaks) for row in flagged_rows)
    return {row.doc_id: list(map(tuple, row.leaks)) for row in flagged_rows}


def test_window_fingerprint_matches_bitwise_majority(spark):
    rng = random.Random(1)
    rows = [
        ([rng.getrandbits(64) - 2**63 for _ in range(70)], rng.randrange(7), width)
        for width in range(1, 64)
    ]
    rows += [([-1] * 63, 0, 63), ([0] * 63, 0, 63)]
    actual = with_fingerprint(
        create_df(spark, rows, "hashes array<long>, start int, width int"), 63
    ).collect()
    assert [row[3] % 2**64 for row in actual] == [
        bitwise_majority(hashes[start:][:width]) for hashes, start, width in rows
    ]


def test_detects_exact_copies_of_any_length_at_any_offset(spark, either_plan):
    items = [
        (length, f"item{length} " + generate_text(length, length - 1))
        for length in range(1, 65)
    ]
    cases = [
        (length, offset) for length, _ in items for offset in (0, 1, length % 11 + 2)
    ]
    texts = [
        (
            doc_id,
            f"{generate_text(doc_id, offset)} {items[length - 1][1]} {generate_text(-doc_id, doc_id % 2)}",
        )
        for doc_id, (length, offset) in enumerate(cases)
    ]
    actual = leaks(spark, [*texts, (-1, generate_text("clean", 3000))], items)
    expected_leaks = [
        [(offset, offset + length, length, 1.0)] for length, offset in cases
    ]
    assert actual == {-1: [], **dict(enumerate(expected_leaks))}


def test_matching_ignores_case_and_punctuation_but_not_word_order(spark):
    words = generate_words("item", 30)
    long_item = generate_words("long", 150)
    texts = [
        (1, "“" + ",\n".join(words).upper() + "”"),
        (2, " ".join(words[::-1])),
        (3, " ".join(long_item[45:110])),
    ]
    actual = leaks(
        spark,
        texts,
        [(7, " ".join(words)), (8, " ".join(long_item)), (9, "-".join(words))],
    )
    assert actual == {1: [(0, 30, 7, 1.0)], 2: [], 3: []}


def test_short_and_long_items_use_same_similarity_threshold(spark):
    items, texts = {
        length: generate_words(length, length) for length in (64, 65, 200)
    }, []
    for length, item in items.items():
        variants = [
            item,
            item[: length // 2],
            item[length // 4 :],
            item[length // 8 :],
            [*item[:30], "edit", *item[31:]],
        ]
        texts += [
            (
                length,
                generate_words("before", 110) + variant + generate_words("after", 110),
            )
            for variant in variants
        ]
    rows = [(doc_id, " ".join(words)) for doc_id, (_, words) in enumerate(texts)]
    actual = leaks(
        spark, rows, [(length, " ".join(item)) for length, item in items.items()]
    )
    for doc_id, (length, words) in enumerate(texts):
        score = max(
            similarity(words[start : start + length], items[length])
            for start in range(len(words) - length)
        )
        assert [leak[2:] for leak in actual[doc_id]] == (
            [(length, approx(score, abs=0.02))] if score >= 0.8 else []
        )
    assert [bool(actual[doc_id]) for doc_id in range(15)] == [
        True,
        False,
        False,
        True,
        True,
    ] * 3


def test_reports_first_of_tied_matches_in_long_document(spark):
    item = generate_text("item", 30)
    text = " ".join(
        [generate_text("before", 60_000), item, generate_text("between", 100), item]
    )
    assert leaks(spark, [(1, text)], [(7, item)]) == {1: [(60_000, 60_030, 7, 1.0)]}


@pytest.mark.parametrize(
    ("radius", "index_rows", "other_items"),
    [(3, 20_000, 0), (7, 20_000, 0), (10, 20_000, 0), (7, 2000, 40)],
)
def test_near_duplicate_detection_matches_brute_force_across_passes(
    spark, radius, index_rows, other_items
):
    rng, items, texts = (
        random.Random(2),
        [generate_words(length, length) for length in (16, 33, 47, 60, 64)],
        [],
    )
    for doc_id in range(60):
        edited = list(items[doc_id % 5])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(3)
        texts.append(
            generate_words(doc_id, doc_id % 9)
            + edited
            + generate_words(-doc_id, doc_id % 4)
        )

    items += [generate_words(f"other {i}", 64) for i in range(other_items)]
    rows = (
        [(i, " ".join(words)) for i, words in enumerate(word_lists)]
        for word_lists in (texts, items)
    )
    actual = leaks(
        spark,
        *rows,
        ContaminationRules(radius, min_similarity=0.7, max_index_rows=index_rows),
    )
    scores = {
        doc_id: best_match_similarity(words, items[doc_id % 5], radius)
        for doc_id, words in enumerate(texts)
    }
    expected = {
        doc_id: [(doc_id % 5, approx(score))]
        for doc_id, score in scores.items()
        if score >= 0.7
    }
    assert {
        doc_id: [leak[2:] for leak in doc_leaks]
        for doc_id, doc_leaks in actual.items()
        if doc_leaks
    } == expected
    assert 10 < len(expected) < 60


def test_detects_near_duplicates_at_any_offset(spark):
    items, texts = [generate_words(length, length) for length in (21, 26, 32, 39)], []
    for item in items:
        for pos in (0, 1, len(item) - 1):
            # Synthetic near-duplicate: the item with one word replaced, preceded by 0 to 8 other words.
            edited = [*item[:pos], "edit", *item[pos + 1 :]]
            texts += [
                generate_words("before", offset) + edited + ["after"]
                for offset in range(9)
            ]

    rows = (
        [(i, " ".join(words)) for i, words in enumerate(word_lists)]
        for word_lists in (texts, items)
    )
    actual = leaks(spark, *rows)
    for doc_id, words in enumerate(texts):
        item = items[doc_id // 27]
        spans = [
            (max(pos, 0), min(pos + len(item), len(words)))
            for pos in range(1 - len(item), len(words))
        ]
        scores = {
            (start, end): similarity(words[start:end], item) for start, end in spans
        }
        [(start, end, item_id, score)] = actual[doc_id]
        assert (item_id, score) == (doc_id // 27, approx(scores[start, end]))
        assert scores[start, end] >= scores[doc_id % 9, doc_id % 9 + len(item)] >= 0.8


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(
        create_docs_df(spark, make_edge_case_documents()), "leaks"
    )
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text("no id", 20)),
        *[(4, generate_text("repeated row", 30))] * 2,
    ]
    benchmark_df = add_conflicting_columns(
        create_df(spark, [*items, (5, generate_text("same id", 12))], BENCHMARK.schema),
        "doc_id",
    )
    flagged_rows = flag_contamination(docs, benchmark_df).collect()
    assert Counter((row.doc_id, row.text) for row in flagged_rows) == Counter(
        make_edge_case_documents()
    )
    leak_counts = Counter(
        (row.doc_id, leak.item_id) for row in flagged_rows for leak in row.leaks
    )
    assert leak_counts == {(6, 4): 2, (7, 5): 1, (None, None): 1}
    clean_rows = drop_contaminated(docs, benchmark_df).collect()
    assert len(clean_rows) == len(flagged_rows) - 4 and all(
        row.leaks == "leaks" for row in clean_rows
    )
    assert_conflicting_columns_preserved(flagged_rows + clean_rows)


def test_empty_tables(spark):
    assert leaks(spark, [], [(1, "an item")]) == {}
    assert leaks(spark, [(1, "a text")], []) == {1: []}
