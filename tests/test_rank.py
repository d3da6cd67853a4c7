"""Tests for PageRank against hand-computed results and a dense linear algebra solution."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pytest import approx
from linkflow.operators.centrality import converged_pagerank
from linkflow.operators.degrees import in_degrees, out_degrees
from linkflow.sources.tables import SITE_OBJECTS
from tests.support import create_df, create_graph, collect_sorted_rows, fetch_sql_rows

FOUR_PAGE_GRAPH = {0: [1, 2], 1: [2], 2: [0], 3: [2]}
DANGLING_NODE_GRAPH = {0: [1], 1: [2], 2: []}


def collect_scores(ranks_df) -> list[float]:
    return [
        score for _, score in collect_sorted_rows(ranks_df.select("page_id", "score"))
    ]


def build_transition_matrix(pages: list[int], links: list[tuple]) -> np.ndarray:
    """Return a matrix whose column ``j`` holds the transition probabilities out of page ``j``."""
    page_index = {page: index for index, page in enumerate(sorted(pages))}
    counts = np.zeros((len(pages), len(pages)))
    for src, dst in links:
        counts[page_index[dst], page_index[src]] += 1
    return counts / np.maximum(counts.sum(axis=0), 1)


def solve_exact_pagerank(
    graph_sql: str, data_dir: str, weights: np.ndarray
) -> np.ndarray:
    pages = [
        page
        for (page,) in fetch_sql_rows(
            f"WITH {graph_sql} SELECT page_id FROM pages", data_dir
        )
    ]
    matrix = build_transition_matrix(
        pages, fetch_sql_rows(f"WITH {graph_sql} SELECT src, dst FROM links", data_dir)
    )
    matrix += np.outer(weights, matrix.sum(axis=0) == 0)
    return np.linalg.solve(np.eye(len(pages)) - 0.85 * matrix, 0.15 * weights)


def test_degrees_include_duplicate_edges_and_self_loops(spark):
    links_df = create_graph(spark, {0: [0, 1, 1, 7], 1: []}).links
    assert (
        collect_sorted_rows(out_degrees(links_df)),
        collect_sorted_rows(in_degrees(links_df)),
    ) == ([(0, 3)], [(0, 1), (1, 2)])


def test_pagerank_falls_back_to_uniform_weights_without_traffic(spark):
    ranks_df = converged_pagerank(
        create_graph(spark, DANGLING_NODE_GRAPH),
        create_df(spark, [(8, 3)], "page_id long, weight long"),
    )
    assert collect_scores(ranks_df) == approx(
        [0.1844167819, 0.3411710466, 0.4744121715]
    )
