"""Tests for each model against held-out data or synthetic data with known structure."""

from __future__ import annotations

import random
from hashlib import md5

import numpy as np
import pytest
from linkflow.models.clients import score_client_anomalies, segment_clients
from linkflow.models.forecast import forecast_traffic
from linkflow.queries.inputs_sql import GRAPH
from tests.support import at, create_df, create_graph, collect_sorted_rows, settings

SECTION_SIZE = 40
LINKS_SQL = f"WITH {GRAPH} SELECT src, dst FROM links WHERE src <> dst"
CLASSIFIED_SCHEMA = "client_ip string, ts timestamp, file string, event_type string"


@pytest.fixture(scope="module")
def sectioned_site(spark):
    """Build six communities whose pages all link to a home page, plus a two-page component and an isolated page."""
    rng = random.Random(1)
    pages = range(6 * SECTION_SIZE)
    adjacency = {
        page: [
            -1,
            rng.choice(pages),
            *(
                page - page % SECTION_SIZE + n
                for n in rng.sample(range(SECTION_SIZE), 8)
            ),
        ]
        for page in pages
    }
    return create_graph(
        spark, {**adjacency, -1: [0, None], 1000: [1001, 1001], 1001: [], 2000: [2000]}
    )


def test_forecast_does_not_leak_future_data(spark):
    requests_df = create_df(
        spark,
        [(at(days=day, hours=9),) for day in range(3) for _ in range(4)],
        "ts timestamp",
    )
    backtest = collect_sorted_rows(forecast_traffic(requests_df))
    assert (
        len(backtest) == 168
        and sum(row[1] for row in backtest) == 12
        and {row[2] for row in backtest} == {0}
    )
    forecast = collect_sorted_rows(
        forecast_traffic(requests_df, days=1, backtest=False)
    )
    assert [row for row in forecast if row[2]] == [(at(days=3, hours=9), 0, 4)]


@pytest.mark.parametrize("kinds", [1, 4, 5])
def test_segmentation_handles_few_distinct_client_profiles(spark, kinds):
    rows = [
        (f"{profile}.{i}", at(), "a", "ok")
        for profile in range(kinds)
        for i in range(3)
        for _ in range(profile + 1)
    ]
    assignments = set(
        collect_sorted_rows(
            segment_clients(create_df(spark, rows, CLASSIFIED_SCHEMA)).select(
                "requests", "segment"
            )
        )
    )
    assert len(assignments) == kinds
    assert {segment for _, segment in assignments} == set(range(min(kinds, 4)))


def test_scanners_and_pollers_have_highest_anomaly_scores(spark):
    rng = random.Random(2)
    normal_rows = [
        (
            f"10.0.0.{client}",
            at(minutes=3 * n),
            f"{rng.randrange(99)}.html",
            rng.choice(["ok"] * 30 + ["not_found"]),
        )
        for client in range(200)
        for n in range(rng.randrange(1, 30))
    ]
    scanner_rows = [
        ("scanner", at(seconds=n), f"{n}.php", "not_found") for n in range(25)
    ]
    poller_rows = [
        ("poller", at(minutes=5 * n), "0.html", "not_implemented") for n in range(25)
    ]
    edge_case_rows = [
        ("one miss", at(), "x", "not_found"),
        (None, at(), "", "bad_request"),
        ("", at(), "", "bad_request"),
    ]
    scored_df = score_client_anomalies(
        create_df(
            spark,
            normal_rows + scanner_rows + poller_rows + edge_case_rows,
            CLASSIFIED_SCHEMA,
        )
    )
    ranked_rows = scored_df.orderBy(-scored_df.anomaly_score).collect()
    assert len(ranked_rows) == 203 and ranked_rows[-1].anomaly_score >= 0
    reasons = {row.client_ip: row.main_reason for row in ranked_rows[:2]}
    assert reasons["scanner"] in ("peak_per_minute", "missing_share")
    assert reasons["poller"] in ("unsupported_share", "repeat_share")
