"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from linkflow.operators.traffic import approx_frequent_files
from linkflow.queries import graph, requests
from linkflow.queries.graph_sql import ADJACENCY_FORWARD, DEGREE_TABLE
from linkflow.queries.inputs_sql import RESOLVED
from linkflow.sources.tables import WEB_REQUESTS
from tests.support import (
    at,
    request,
    collect_sorted_rows,
    fetch_sql_rows,
    write_data_folder,
)


def test_approx_degree_quintiles_within_error_bounds(spark, small_data):
    _, in_degrees, out_degrees = zip(*fetch_sql_rows(DEGREE_TABLE, small_data))
    estimates = collect_sorted_rows(graph.approx_degree_quintiles(spark, small_data))
    assert len(estimates) == 12
    for direction, percentile, degree in estimates:
        exact = np.sort(in_degrees if direction == "in" else out_degrees)
        within_rank_error = (
            np.abs(np.arange(1, len(exact) + 1) - percentile / 100 * len(exact))
            <= 0.001 * len(exact) + 1
        )
        assert degree in {0: exact[:1], 100: exact[-1:]}.get(
            percentile, exact[within_rank_error]
        )


def test_approx_reach_within_error_bounds(spark, small_data):
    one_hop = {
        page: {page, *targets}
        for page, targets in fetch_sql_rows(ADJACENCY_FORWARD, small_data)
    }
    two_hop = {
        page: set().union(*(one_hop[target] for target in one_hop[page]))
        for page in one_hop
    }
    three_hop = {
        page: set().union(*(two_hop[target] for target in one_hop[page]))
        for page in one_hop
    }
    estimates = collect_sorted_rows(graph.approx_reach(spark, small_data))
    assert [row[:2] for row in estimates] == [
        (page, len(one_hop[page])) for page in sorted(one_hop)
    ]
    assert all(
        1 <= reach_1 <= reach_2 <= reach_3 <= len(one_hop)
        for _, reach_1, reach_2, reach_3 in estimates
    )
    for column, exact in ((2, two_hop), (3, three_hop)):
        within_tolerance = [
            abs(row[column] - len(exact[row[0]])) <= max(1, 0.15 * len(exact[row[0]]))
            for row in estimates
        ]
        assert np.mean(within_tolerance) >= 0.95


def test_approx_distinct_clients_within_error_bounds(spark, small_data):
    clients_by_day = defaultdict(list)
    for day, client in fetch_sql_rows(
        f"WITH {RESOLVED} SELECT ts::DATE, client_ip FROM resolved", small_data
    ):
        clients_by_day[day].append(client)
    estimates = collect_sorted_rows(requests.approx_distinct_clients(spark, small_data))
    assert [row[:2] for row in estimates] == [
        (day, len(clients_by_day[day])) for day in sorted(clients_by_day)
    ]
    for day, _, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7), window_estimates):
            exact = len(
                {
                    client
                    for lag in range(window_days)
                    for client in clients_by_day[day - timedelta(lag)]
                    if client
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_weekly_window_spans_seven_calendar_days_and_allows_zero_clients(
    spark, tmp_path
):
    peer_by_day = {0: None, 1: "192.0.2.1", 7: "", 8: "192.0.2.2"}
    rows = [
        request(day, ts=at(days=day), peer=peer) for day, peer in peer_by_day.items()
    ]
    data_dir = write_data_folder(tmp_path, {WEB_REQUESTS: rows})
    estimates = collect_sorted_rows(requests.approx_distinct_clients(spark, data_dir))
    assert [row[1:] for row in estimates] == [
        (1, 0, 0),
        (1, 1, 1),
        (1, 0, 1),
        (1, 1, 1),
    ]


def assert_frequent_files(estimates: list[tuple], files: list[str]) -> None:
    exact, total = Counter(files), len(files)
    assert {file for file, count in exact.items() if count >= 0.002 * total} <= {
        row[0] for row in estimates
    }
    for file, estimate, reported_total in estimates:
        assert reported_total == total
        assert (
            exact[file] >= 0.001 * total
            and abs(estimate - exact[file]) <= 0.0005 * total
        )


def test_approx_frequent_files_within_error_bounds(spark, small_data):
    files = [
        file
        for (file,) in fetch_sql_rows(
            f"WITH {RESOLVED} SELECT file FROM resolved WHERE file <> ''", small_data
        )
    ]
    assert_frequent_files(
        collect_sorted_rows(requests.approx_frequent_files(spark, small_data)), files
    )


def test_approx_frequent_files_when_cardinality_exceeds_sketch_capacity(spark):
    file_expr = "CASE WHEN id % 500 = 1 THEN 'just enough' WHEN id % 3 = 0 THEN 'home' ELSE string(id) END AS file"
    files_df = spark.range(400_000).selectExpr(file_expr)
    assert_frequent_files(
        collect_sorted_rows(approx_frequent_files(files_df)),
        files_df.toArrow()[0].to_pylist(),
    )
