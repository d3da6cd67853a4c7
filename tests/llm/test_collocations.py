"""Test the trie and phrase counts against ``Counter``, and ranked collocations against brute force and SQL."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from linkflow.llm import phrase_counts, queries
from linkflow.llm.collocations import (
    COLLOCATIONS_SQL,
    CollocationRules,
    mine_collocations,
    rank_collocations,
)
from linkflow.llm.hat_trie import HatTrie, KeyFormat, merge_runs
from linkflow.llm.phrase_counts import CountingLimits, count_phrases
from linkflow.llm.tables import DOCUMENTS
from tests.llm.support import (
    lower_ascii,
    generate_words,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows, settings

TEXTS_SCHEMA = "lang string, text string"
SMALL_LIMITS = CountingLimits(
    short_ids=5, container_keys=16, trie_keys=200, block_keys=8, fan_in=16
)


def phrases_in(rows: list[tuple], max_words: int = 5) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^ \t]+", segment)
            spans = (
                (start, size)
                for size in range(1, max_words + 1)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *words[start : start + size])
                for start, size in spans
            )
    return counts


def brute_force_collocations(rows: list[tuple], rules: CollocationRules) -> list[tuple]:
    counts = phrases_in(rows, rules.max_words)
    ranked = []
    for lang in {key[0] for key in counts}:
        freqs = {key[1:]: count for key, count in counts.items() if key[0] == lang}
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            " ".join(words): words
            for words, count in freqs.items()
            if len(words) > 1 and count >= rules.min_count
        }
        scored = []
        for phrase, words in candidates.items():
            enclosing_counts = (
                freqs[candidates[text]]
                for text in candidates
                if text != phrase and f" {phrase} " in f" {text} "
            )
            if not any(
                100 * count >= rules.nested_percent * freqs[words]
                for count in enclosing_counts
            ):
                splits = (
                    (k, freqs[words[:k]], freqs[words[k:]])
                    for k in range(1, len(words))
                )
                score, _, left, right = min(
                    (1000 * freqs[words] * total_words // (x * y), k, x, y)
                    for k, x, y in splits
                )
                scored.append((phrase, freqs[words], left, right, total_words, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        ranked += [
            (lang, rank, *row) for rank, row in enumerate(scored[: rules.top], 1)
        ]
    return sorted(ranked)


def generate_texts(count: int) -> list[tuple]:
    rng = random.Random(count)
    tokens = [
        *"a b c D d É é 😀 ￮ x\0 x\xa0y".split(" "),
        "New York",
        "as well as",
        "one two three four five six",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!", " ;\r"]
    texts = (
        "".join(
            rng.choice(tokens) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        )
        for _ in range(count)
    )
    return [(rng.choice(["en", "en", "de", "und", None, ""]), text) for text in texts]


@pytest.mark.parametrize("id_bytes", [4, 8])
def test_trie_preserves_counts_across_bursts_and_spills(id_bytes):
    rng = np.random.default_rng(1)
    key_format = KeyFormat(4, id_bytes)
    ids = rng.zipf(1.6, (6000, 4)).clip(1, 100) << 8 * (id_bytes - 1)
    ids[::3, 2:] = 0
    trie, runs = HatTrie(key_format, capacity=8), []
    for chunk in np.array_split(ids, 12):
        trie.add(key_format.pack(chunk))
        runs += trie.spill(keep=400)
        assert len(trie) <= 400
    runs += trie.spill()

    def unpack_runs(packed_runs) -> list[tuple]:
        return [
            pair
            for keys, counts in packed_runs
            for pair in zip(map(tuple, key_format.unpack(keys).tolist()), counts)
        ]

    assert len(trie) == 0 and all(
        unpack_runs([run]) == sorted(dict(unpack_runs([run])).items()) for run in runs
    )
    runs.sort(key=lambda run: run.keys[:1].tobytes())
    assert unpack_runs(merge_runs(runs, step=50)) == sorted(
        Counter(map(tuple, ids.tolist())).items()
    )


@pytest.mark.parametrize(
    "limits", [CountingLimits(), SMALL_LIMITS], ids=["roomy", "cramped"]
)
def test_phrase_counts_are_exact_regardless_of_limits(spark, limits):
    rows = generate_texts(300)
    actual = count_phrases(
        create_df(spark, rows, TEXTS_SCHEMA).repartition(3), 3, 5, limits
    ).collect()
    expected = {key: count for key, count in phrases_in(rows).items() if count >= 3}
    assert (
        len(actual) == len(expected)
        and {(row.lang, *row.words): row["count"] for row in actual} == expected
    )


@pytest.mark.parametrize(
    "rules", [CollocationRules(4, top=60), CollocationRules(2, 3, nested_percent=50)]
)
def test_collocations_match_brute_force(spark, as_if_large, rules):
    rows = generate_texts(200)
    assert (
        collect_sorted_rows(
            mine_collocations(create_df(spark, rows, TEXTS_SCHEMA), rules)
        )
        == brute_force_collocations(rows, rules)
        != []
    )


def test_top_collocations_query_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(DOCUMENTS.path_in(small_data)).create_view(
            DOCUMENTS.name
        )
        expected = connection.sql(COLLOCATIONS_SQL).fetchall()
    actual = queries.top_collocations(spark, small_data)
    assert actual.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collect_sorted_rows(actual) == sorted(expected) != []


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 10**15 + 37
    phrase_count = 10**14 + 3
    left = 3 * 10**14 + 1
    right = 10**14 + 7
    rows = [
        ("en", ["x"], left, total_words),
        ("en", ["y"], right, total_words),
        ("en", ["x", "y"], phrase_count, total_words),
    ]
    rows += [
        ("de", ["x"], total_words - 1, total_words),
        ("de", ["x", "x"], total_words - 2, total_words),
    ]
    ranked = rank_collocations(
        create_df(spark, rows, "lang string, words array<string>, count long, n long")
    )
    assert collect_sorted_rows(ranked.select("lang", "score")) == [
        ("de", 999),
        ("en", 1000 * phrase_count * total_words // (left * right)),
    ]


def test_skewed_prefix_is_split_across_tasks(spark, as_if_large, monkeypatch):
    rows = [
        (
            "en",
            ".".join(
                "of the {} {}".format(*generate_words((n, m), 2)) for m in range(60)
            ),
        )
        for n in range(300)
    ]
    original_merge = phrase_counts._merge_ahead
    partition_sizes = []

    def spy(blocks, *args):
        partition_sizes.extend(
            size
            for _, size in blocks.groupBy("part")
            .agg(F.sum(length("entries")))
            .collect()
        )
        return original_merge(blocks, *args)

    monkeypatch.setattr(phrase_counts, "_merge_ahead", spy)
    with settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        counts_df = count_phrases(
            create_df(spark, rows, TEXTS_SCHEMA), 100, 5, CountingLimits(short_ids=2)
        )
    assert counts_df.filter("words = array('of', 'the')").first()["count"] == 18_000
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_handles_edge_case_documents(spark):
    rows = [(None, text) for _, text in make_edge_case_documents()]
    rules = CollocationRules(2)
    docs = add_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "phrase", "n", "code"
    )
    assert collect_sorted_rows(
        mine_collocations(docs, rules)
    ) == brute_force_collocations(rows, rules)


@pytest.mark.parametrize("rows", [[], [("en", None), ("de", "too rare")]])
def test_returns_empty_result_without_frequent_phrases(spark, rows):
    assert (
        collect_sorted_rows(mine_collocations(create_df(spark, rows, TEXTS_SCHEMA)))
        == []
    )
