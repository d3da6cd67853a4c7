"""Test sharded k-means against a pure-Python integer implementation of Lloyd's algorithm."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from linkflow.llm import queries
from linkflow.llm.centroids import KMeansSettings, cluster_vectors
from linkflow.llm.tables import EMBEDDINGS
from tests.llm.support import add_conflicting_columns, write_corpus
from tests.support import create_df, collect_sorted_rows, shuffled_by

SMALL_SETTINGS = KMeansSettings(
    clusters=5, rounds=2, dimensions=7, scale=2, shards=3, block_rows=16
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_lloyd(
    rows: list[tuple], settings: KMeansSettings
) -> tuple[list[tuple], list[list[int]]]:
    def is_valid(vector: list | None) -> bool:
        return len(vector or ()) == settings.dimensions and all(
            x is not None and math.isfinite(x) for x in vector
        )

    points = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
        if is_valid(vector)
    ]
    shuffled = sorted(
        points,
        key=lambda row: (row[0] is None, sha256(f"{settings.seed}:{row[0]}"), row[1]),
    )
    centroids = [point for _, point in shuffled[: settings.clusters]]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(settings.rounds):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest(point)[0]].append(point)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*members)] or centroid
            for members, centroid in zip(clusters, centroids)
        ]
    return [(vec_id, *find_nearest(point)) for vec_id, point in points], centroids


def assert_matches_reference_lloyd(
    spark, rows: list[tuple], settings: KMeansSettings
) -> None:
    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    actual = cluster_vectors(
        add_conflicting_columns(
            create_df(spark, rows, EMBEDDINGS.schema), "block", "cluster"
        ),
        settings,
    )
    assignments, centroids = reference_lloyd(rows, settings)
    assert Counter(collect_sorted_rows(actual.assignments)) == Counter(
        (*row[:2], null_on_overflow(row[2])) for row in assignments
    )
    cluster_distances = [
        [distance for _, cluster, distance in assignments if cluster == i]
        for i in range(len(centroids))
    ]
    assert collect_sorted_rows(actual.clusters) == [
        (i, centroid, len(dists), null_on_overflow(sum(dists)))
        for i, (centroid, dists) in enumerate(zip(centroids, cluster_distances))
    ]


def generate_low_cardinality_vectors(count: int, dimensions: int = 7) -> list[tuple]:
    """Generate random vectors with few distinct values, so that many distances tie."""
    rng = random.Random(count)
    return [
        (vec_id, rng.choices([-1.0, -0.3, 0.0, 0.7], k=dimensions))
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(("shards", "block_rows"), [(1, 1000), (7, 9)])
def test_matches_reference_for_any_shard_count_and_block_size(
    spark, shards, block_rows
):
    assert_matches_reference_lloyd(
        spark,
        generate_low_cardinality_vectors(300),
        replace(SMALL_SETTINGS, shards=shards, block_rows=block_rows),
    )


def test_handles_invalid_vectors_and_duplicate_or_null_ids(spark):
    invalid = [
        None,
        [],
        [0.0] * 6,
        [0.0] * 8,
        *([0.0] * 6 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    duplicates = [(1, [0.5] * 7)] * 3 + [
        (1, [-64.0] * 7),
        (None, [63.5] * 7),
        (None, [9.0] * 7),
        (None, [-0.0] * 7),
    ]
    assert_matches_reference_lloyd(
        spark, [*enumerate(invalid, 10), *duplicates], SMALL_SETTINGS
    )


def test_distances_are_exact_within_64_bits_and_null_on_overflow(spark):
    outliers = [
        (100, [1.2e9 + 0.5] + [0.0] * 6),
        (101, [0.0] * 6 + [-1.3e9]),
        (102, [0.0] * 3 + [1e15] + [0.0] * 3),
    ]
    assert_matches_reference_lloyd(
        spark, generate_low_cardinality_vectors(40) + outliers, SMALL_SETTINGS
    )
    assert_matches_reference_lloyd(
        spark,
        generate_low_cardinality_vectors(40) + outliers,
        replace(SMALL_SETTINGS, clusters=1, rounds=0),
    )


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark, tmp_path):
    assert_matches_reference_lloyd(
        spark, generate_low_cardinality_vectors(2), replace(SMALL_SETTINGS, rounds=1)
    )
    assert (
        collect_sorted_rows(
            queries.embedding_clusters(spark, write_corpus(tmp_path, {}))
        )
        == []
    )


def test_extra_iteration_does_not_reshuffle_vectors(spark):
    vectors = create_df(
        spark, generate_low_cardinality_vectors(2000, 512), EMBEDDINGS.schema
    )
    shuffle_bytes = []
    for rounds in (0, 1):
        with shuffled_by(spark) as shuffle_metrics:
            cluster_vectors(
                vectors, KMeansSettings(clusters=2, rounds=rounds, dimensions=512)
            )
        shuffle_bytes.append(shuffle_metrics["bytes"])
    assert shuffle_bytes[0] < shuffle_bytes[1] < 1.4 * shuffle_bytes[0]


def test_embedding_clusters_query_matches_reference(spark, small_data):
    table = pq.read_table(EMBEDDINGS.path_in(small_data)).to_pydict()
    assignments, centroids = reference_lloyd(
        list(zip(table["vec_id"], table["embedding"])), KMeansSettings()
    )
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert collect_sorted_rows(queries.embedding_clusters(spark, small_data)) == sorted(
        expected
    )
