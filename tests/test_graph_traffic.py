"""Tests for the shuffle volume of block-partitioned graph jobs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from linkflow.operators import centrality
from linkflow.operators.similarity import related_pages
from linkflow.plans.scratch import stage
from tests.support import create_graph, shuffled_by

PAGES, LINKS_PER_PAGE = 600, 30


@pytest.fixture(scope="module")
def tangle(spark):
    rng = random.Random(1)
    return create_graph(
        spark,
        {page_id: rng.sample(range(PAGES), LINKS_PER_PAGE) for page_id in range(PAGES)},
    )


def count_shuffled_rows(spark, job) -> int:
    with shuffled_by(spark) as shuffle_metrics:
        job().collect()
    return shuffle_metrics["rows"]


def test_converged_pagerank_shuffles_edges_once_and_few_rows_per_page(spark, tangle):
    assert count_shuffled_rows(
        spark, lambda: centrality.converged_pagerank(tangle)
    ) < PAGES * (LINKS_PER_PAGE + 40)


def test_related_pages_shuffles_fewer_rows_than_pair_count(spark):
    rng = random.Random(3)
    n_sources = 40
    n_targets = 200
    adjacency = {
        page_id: rng.sample(range(100, 1500), n_targets * (page_id < n_sources))
        for page_id in range(1500)
    }
    assert (
        count_shuffled_rows(
            spark, lambda: related_pages(create_graph(spark, adjacency))
        )
        < n_sources * n_targets**2 / 8
    )


def test_extra_hits_iterations_shuffle_fewer_rows_than_page_count(spark, tangle):
    one_iteration_rows, three_iteration_rows = (
        count_shuffled_rows(
            spark, lambda: centrality.hubs_and_authorities(tangle, n_iterations)
        )
        for n_iterations in (1, 3)
    )
    assert three_iteration_rows - one_iteration_rows < PAGES
