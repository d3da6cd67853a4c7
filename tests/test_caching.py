"""Tests for cache savings against a hand-computed example and a sequential replay of the requests."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest

from linkflow.operators.caching import cache_savings
from linkflow.sources.tables import OBJECT_CHANGES, SITE_OBJECTS, WEB_REQUESTS
from tests.support import (
    at,
    create_df,
    request,
    collect_sorted_rows,
    settings,
    shuffled_by,
)

HOME_PAGE = "html-pages/0.html"


def run_cache_savings(
    spark, requests: list, objects: list, changes: list, *ttls: int
) -> list[tuple]:
    inputs = zip(
        (requests, objects, changes), (WEB_REQUESTS, SITE_OBJECTS, OBJECT_CHANGES)
    )
    return collect_sorted_rows(
        cache_savings(
            *(create_df(spark, rows, table.schema) for rows, table in inputs), ttls
        )
    )


def test_savings_match_hand_computed_example(spark):
    # Origin fetches occur at -30, 30 and 95 seconds. The page changes at 0, reverts at 20, is emptied at 40 and is deleted at 90.
    seconds = [-30, -30, 0, 20, 29.999999, 30, 40, 95, 100, 110]
    bodies = {0: b"longer", 20: b"abc", 40: b"", 90: None, 105: b""}
    requests = [
        request(request_id, ts=at(seconds=second))
        for request_id, second in enumerate(seconds)
    ]
    requests += [
        request(20, ts=at(seconds=-40), country="Cuba"),
        request(21, ts=at(seconds=-40), method="PUT"),
    ]
    changes = [
        (second, HOME_PAGE, at(seconds=second), body) for second, body in bodies.items()
    ]
    assert run_cache_savings(spark, requests, [(HOME_PAGE, b"abc")], changes, 60) == [
        (60, date(2025, 3, 2), 1, 1, 3, 0),
        (60, date(2025, 3, 3), 2, 6, 6 + 3 + 3, 3),
    ]


def test_hot_page_with_many_fetches_matches_sequential_replay(spark, as_if_large):
    rng = random.Random(1)
    accesses = sorted(
        (rng.randrange(3000), i % 3 and rng.randrange(40)) for i in range(9000)
    )
    fetch_counts, fetched_at = Counter(), {}
    for second, page_id in accesses:
        for ttl in (70, 900):
            if second - fetched_at.get((page_id, ttl), -ttl) >= ttl:
                fetched_at[page_id, ttl] = second
                fetch_counts[ttl] += 1
    requests = [
        request(request_id, f"/{page_id}.html", ts=at(seconds=second))
        for request_id, (second, page_id) in enumerate(accesses)
    ]
    expected = [
        (ttl, at().date(), count, 9000 - count, 0, 0)
        for ttl, count in fetch_counts.items()
    ]
    assert (
        run_cache_savings(spark, rng.sample(requests, len(requests)), [], [], 70, 900)
        == expected
    )


def test_rejects_non_positive_ttl(spark):
    with pytest.raises(ValueError, match="lifetime"):
        run_cache_savings(spark, [], [], [], 0)


def test_non_skewed_keys_are_replayed_across_batches_with_one_shuffle(spark):
    requests = [request(i, f"/{i % 4}.html", ts=at(seconds=i)) for i in range(1200)]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ), shuffled_by(spark) as shuffle_metrics:
        assert run_cache_savings(spark, requests, [], [], 60) == [
            (60, at().date(), 80, 1120, 0, 0)
        ]
    assert shuffle_metrics["rows"] < 2 * len(requests)
