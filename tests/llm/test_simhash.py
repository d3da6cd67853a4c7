"""Tests for SimHash grouping, the Hamming join and connected components against brute-force references."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pytest import approx

from linkflow.llm.components import EDGE_SCHEMA, find_connected_components
from linkflow.llm.pigeonhole import (
    HammingIndex,
    allocate_thresholds,
    choose_partition_count,
    find_spanning_edges,
)
from linkflow.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_docs_df,
    lower_ascii,
    generate_words,
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_counts = Counter(
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def connected_components(nodes: set, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(fingerprints: set[int], radius: int) -> dict[int, int]:
    edges = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    )
    return connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - 2**64 * (value >> 63)


def generate_clustered_fingerprints() -> set[int]:
    """Generate random walks that flip 1-4 bits per step. A third of the walks share their lower 44 bits."""
    rng, fingerprints = random.Random(1), set()
    for walk in range(150):
        free_bits = range(44, 64) if walk % 3 == 0 else range(64)
        value = sum(rng.getrandbits(1) << bit for bit in free_bits)
        for _ in range(12):
            fingerprints.add(to_signed_int64(value))
            value ^= sum(1 << bit for bit in rng.sample(free_bits, rng.randint(1, 4)))
    return fingerprints


def generate_near_duplicates() -> list[tuple]:
    rng, rows = random.Random(2), []
    for seed in range(12):
        words = generate_words(seed, 500)
        for _ in range(8):
            rows.append((rng.randrange(100, 10**6), " ".join(words)))
            words[rng.randrange(500)] = "edit"
    return rows


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark, either_plan):
    rows = [
        *make_edge_case_documents(),
        *generate_near_duplicates(),
        (10, "one\t"),
        (11, "two WORDS"),
        (None, "Two words"),
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = cluster_by_hamming_distance(set(fingerprints), 2)
    members = {
        root: [n for (n, _), value in zip(rows, fingerprints) if roots[value] == root]
        for root in roots.values()
    }
    min_doc_ids = {
        root: min((n for n in doc_ids if n is not None), default=None)
        for root, doc_ids in members.items()
    }
    assert len(members) < len(set(fingerprints))

    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    expected = [
        (n, f"{v:016x}", min_doc_ids[roots[v]], len(members[roots[v]]))
        for (n, _), v in zip(rows, fingerprints)
    ]
    assert_same_rows(collect_sorted_rows(find_near_duplicate_groups(docs_df)), expected)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        min_doc_ids.values()
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_bit_counts_do_not_overflow_on_long_text():
    assert fingerprint(
        b"a " * 70_000 + b"b " * 10_000
    ) % 2**64 == reference_fingerprint("a a a")


@pytest.mark.parametrize(
    ("radius", "n_partitions"), [(2, None), (2, 2), (3, 2), (3, 6)]
)
def test_hamming_join_components_match_brute_force(spark, radius, n_partitions):
    fingerprints = generate_clustered_fingerprints()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = find_spanning_edges(
            create_df(spark, zip(fingerprints), "fingerprint long"),
            radius,
            n_partitions,
        ).collect()
    assert connected_components(fingerprints, edges) == cluster_by_hamming_distance(
        fingerprints, radius
    )


def test_skewed_bucket_is_salted_without_losing_edges(spark, as_if_large):
    fingerprints_df = (
        spark.range(2**15).filter("bit_count(id) % 2 = 0").toDF("fingerprint")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        edges_df = find_spanning_edges(fingerprints_df, 2, n_partitions=32)
    assert "_salt" in edges_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted_rows(
        find_connected_components(edges_df).groupBy("root").count()
    ) == [(0, 2**14 - 1)]


def test_index_groups_correlated_bits_and_skips_skewed_partition(spark):
    rng = random.Random(3)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = np.array(
        [
            rng.getrandbits(63) & ~correlated_mask | correlated_mask * (i % 2)
            for i in range(20_000)
        ]
    )
    index = HammingIndex.fit(
        create_df(spark, zip(fingerprints.tolist()), "fingerprint long"), radius=2
    )
    assert sorted(index.partitions[0]) == list(range(0, 63, 3))
    assert {tuple(column) for column in index.thresholds(fingerprints).T} <= {
        (-1, 0, 1),
        (-1, 1, 0),
    }


def test_candidate_estimates_are_exact_for_single_slice_partitions(spark):
    fingerprints = np.array(sorted(generate_clustered_fingerprints()))
    index = HammingIndex.fit(
        create_df(spark, zip(fingerprints.tolist()), "fingerprint long"),
        radius=2,
        n_partitions=4,
    )
    mask = np.uint64(sum(1 << bit for bit in index.partitions[1]))
    distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints[:50]).view(np.uint64) & mask
    )
    expected = [(distances <= threshold).sum(axis=0) for threshold in range(3)]
    assert index.estimated_candidates(fingerprints[:50])[1] == approx(
        np.array(expected), rel=1e-4
    )


def test_threshold_allocation_is_valid_and_minimizes_cost():
    costs = np.random.default_rng(4).random((3, 5, 40)).cumsum(axis=1)
    thresholds, total_costs = allocate_thresholds(costs)

    def compute_cost(allocation, query: int) -> float:
        return sum(
            costs[partition, threshold, query]
            for partition, threshold in enumerate(allocation)
            if threshold >= 0
        )

    valid_allocations = [
        allocation
        for allocation in itertools.product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for query, chosen in enumerate(map(tuple, thresholds.T)):
        assert chosen in valid_allocations
        assert (
            compute_cost(chosen, query)
            == approx(total_costs[query])
            == min(compute_cost(allocation, query) for allocation in valid_allocations)
        )


def test_partition_count_decreases_with_corpus_size():
    assert [
        choose_partition_count(count, radius=2) for count in (10**3, 10**7, 10**10)
    ] == [3, 3, 2]


def test_finds_path_and_star_components_across_partitions(spark, two_partitions):
    nodes = random.Random(5).sample(range(-500, 500), 600)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], node) for node in nodes[301:590]),
        nodes[595:597],
    ]
    roots_df = find_connected_components(
        create_df(
            spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
        ).repartition(6),
        50,
    )
    assert dict(roots_df.collect()) == {
        node: root
        for node, root in connected_components(set(nodes), edges).items()
        if node != root
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_docs_df(spark, [])).count() == 0
