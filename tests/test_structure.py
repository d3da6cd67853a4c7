"""Tests for graph algorithms on worst-case topologies: long chains, site maps and groups of duplicate pages."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkflow.operators import cores, similarity, spreading
from linkflow.operators.components import strong_components, weak_components
from linkflow.operators.cores import link_cores
from linkflow.plans.relay import LinkPropagator
from linkflow.plans.scratch import new_scratch_path, scratch_scope, stage
from linkflow.plans.sizes import SMALL_INPUT_SETTING
from linkflow.queries import graph_sql
from linkflow.queries.inputs import load_link_graph
from linkflow.sources.tables import GRAPH_EDGES, GRAPH_VERTICES
from tests.support import (
    assert_matches_sql,
    make_edge_rows,
    create_graph,
    collect_sorted_rows,
    settings,
    shuffled_by,
    write_data_folder,
)


@pytest.fixture
def check(spark, two_partitions, tmp_path):
    """Return a helper that asserts a graph operator matches its brute-force SQL reference."""

    def assert_matches_reference(
        operator, sql: str, adjacency: dict[int, list[int]]
    ) -> None:
        data_dir = write_data_folder(
            tmp_path,
            {
                GRAPH_VERTICES: list(zip(adjacency)),
                GRAPH_EDGES: make_edge_rows(adjacency),
            },
        )
        assert_matches_sql(operator(load_link_graph(spark, data_dir)), sql, data_dir)

    return assert_matches_reference


def test_strong_components_on_ring_with_pruning_and_chain_contraction(
    spark, check, monkeypatch
):
    for name, value in {
        "STEPS_PER_CHECKPOINT": 2,
        "STINTS": (1, 1),
        "CHECKPOINTS_BEFORE_SHORTCUTS": 2,
    }.items():
        monkeypatch.setattr(spreading, name, value)
    ring = {
        page: [(page + 1) % 16] + [page - 1] * (page % 5 == 1) for page in range(16)
    }
    with settings(spark, {SMALL_INPUT_SETTING: "-1"}):
        check(
            strong_components,
            graph_sql.STRONG_COMPONENTS,
            {**ring, 20: [21, 3], 21: [20]},
        )


def test_weak_components_on_long_disjoint_chains(check):
    pages = random.Random(1).sample(range(1500), 1500)
    adjacency = {
        page: [] if i % 700 == 0 else [pages[i - 1]] for i, page in enumerate(pages)
    }
    check(weak_components, graph_sql.WEAK_COMPONENTS, adjacency)


def test_link_cores_when_strip_converges_long_after_clique(check):
    clique = {page: list(range(page)) for page in range(25)}
    strip = {page: [page + 1, page + 2] for page in range(100, 130)}
    check(link_cores, graph_sql.LINK_CORES, clique | strip | {0: [100, 101]})


@pytest.mark.parametrize(("length", "has_index"), [(10_000, False), (1500, True)])
def test_link_cores_peels_strip_with_shuffled_ids_in_blocks(
    spark, two_partitions, monkeypatch, length, has_index
):
    carry_calls = []
    original_carry = LinkPropagator.carry
    monkeypatch.setattr(
        LinkPropagator,
        "carry",
        lambda propagator, values_df: carry_calls.append(1)
        or original_carry(propagator, values_df),
    )
    monkeypatch.setattr(cores, "TIES_PER_BLOCK", 3 * length)
    pages = random.Random(3).sample(range(length), length)
    strip = {page: pages[i + 1 : i + 3] for i, page in enumerate(pages)}
    cores_df = link_cores(
        create_graph(spark, strip | ({-1: pages} if has_index else {}))
    )
    n_pages = len(pages) + has_index
    assert collect_sorted_rows(cores_df.groupBy("core", "core_size").count()) == [
        (2 + has_index, n_pages, n_pages)
    ]
    assert len(carry_calls) < 200


def test_link_cores_are_exact_with_small_blocks_and_pages_exceeding_block_size(
    check, monkeypatch
):
    for name, value in {
        "STEPS_PER_CHECKPOINT": 1,
        "CHECKPOINTS_BEFORE_BLOCKS": 1,
        "TIES_PER_BLOCK": 150,
    }.items():
        monkeypatch.setattr(cores, name, value)
    rng = random.Random(4)
    random_graph = {
        page: rng.sample(range(page // 2, 200), rng.randrange(7)) for page in range(200)
    }
    strip = {page: [page + 1, page + 2, page + 3] for page in range(200, 260)}
    ring = {300 + i: [300 + (i + offset) % 40 for offset in (1, 2)] for i in range(40)}
    check(
        link_cores,
        graph_sql.LINK_CORES,
        random_graph | strip | ring | {-1: list(range(30, 230)), -2: []},
    )


def test_strong_components_on_many_small_linked_cycles(check):
    rng = random.Random(2)
    adjacency = {
        page: [
            page // 3 * 3 + (page + 1) % 3,
            *rng.sample(range(page, 130), rng.randrange(2)),
        ]
        for page in range(120)
    }
    check(
        strong_components,
        graph_sql.STRONG_COMPONENTS,
        {**adjacency, 120: [120], 121: [122], 122: []},
    )


@pytest.mark.parametrize("ordinary_targets", [2, 8])
def test_related_pages_are_exact_with_overlapping_site_maps(
    check, monkeypatch, ordinary_targets
):
    monkeypatch.setattr(similarity, "TARGETS_PER_BLOCK", 16)
    rng = random.Random(ordinary_targets)
    out_degrees = [
        200,
        150,
        120,
        40,
        30,
        30,
        12,
        9,
        *(rng.randrange(5) for _ in range(40)),
    ]
    adjacency = {page: [] for page in range(200)} | {
        7 + n: rng.sample(range(200), degree) for n, degree in enumerate(out_degrees)
    }
    check(
        lambda graph: similarity.related_pages(graph, 5, ordinary_targets),
        graph_sql.RELATED_PAGES,
        adjacency,
    )


def generate_site_map_graph(n_pages: int) -> dict[int, list[int]]:
    rng = random.Random(n_pages)
    return {page: [] for page in range(n_pages)} | {
        -n: rng.sample(range(n_pages), n_pages * 2 // 5) for n in range(1, 21)
    }


def test_related_pages_are_exact_and_shuffle_scales_linearly_on_random_site_maps(
    spark, check
):
    check(
        similarity.related_pages, graph_sql.RELATED_PAGES, generate_site_map_graph(1500)
    )
    shuffle_row_counts = []
    for n_pages in (2000, 4000):
        with shuffled_by(spark) as shuffle_metrics:
            assert (
                len(
                    similarity.related_pages(
                        create_graph(spark, generate_site_map_graph(n_pages))
                    ).collect()
                )
                == 5 * n_pages
            )
        shuffle_row_counts.append(shuffle_metrics["rows"])
    assert 0 < shuffle_row_counts[1] < 2.2 * shuffle_row_counts[0]


def test_scratch_tables_do_not_accumulate_across_passes(
    spark, two_partitions, monkeypatch
):
    scratch_row_counts = []
    original_shorten_chains = spreading._shorten_chains
    with scratch_scope(spark):
        scratch_dir = Path(
            new_scratch_path(spark, "probe").removeprefix("file:")
        ).parent

        def spy(*args):
            scratch_row_counts.append(
                sum(
                    pq.read_metadata(file).num_rows
                    for file in scratch_dir.rglob("part-*")
                )
            )
            return original_shorten_chains(*args)

        monkeypatch.setattr(spreading, "_shorten_chains", spy)
        initial_values_df = spark.range(400).selectExpr(
            "id AS page_id", "if(id = 0, 0, NULL) AS value"
        )
        depths_df = spreading.propagate_minimum(
            initial_values_df,
            stage(spark.range(399).selectExpr("id AS src", "id + 1 AS dst")),
            1,
        )
        assert (
            collect_sorted_rows(depths_df) == [(page, page) for page in range(400)]
            and len(list(scratch_dir.iterdir())) == 2
        )
    assert (
        len(scratch_row_counts) > 4 and max(scratch_row_counts) == scratch_row_counts[1]
    )


def test_related_pages_avoids_pair_explosion_on_large_site_map(spark):
    n_pages = 60_000
    graph = create_graph(
        spark,
        {page: [] for page in range(n_pages)}
        | {-1: list(range(n_pages)), -2: [9, 4000]},
    )
    related_df = similarity.related_pages(graph)
    assert collect_sorted_rows(related_df.filter("page_id = 9")) == [
        (9, 1, 4000, 2),
        *((9, n + 2, n, 1) for n in range(4)),
    ]


def test_similar_link_sets_with_duplicates_and_near_duplicates(check, monkeypatch):
    monkeypatch.setattr(similarity, "COPIES_PER_BLOCK", 4)
    rng = random.Random(3)
    base_link_sets = [rng.sample(range(240), size) for size in (4, 5, 8, 9, 20, 100)]
    adjacency = {
        page: base_link_sets[page % 6][rng.randrange(3) :]
        + rng.sample(range(6), rng.randrange(3))
        for page in range(240)
    }
    check(similarity.similar_link_sets, graph_sql.SIMILAR_LINK_SETS, adjacency)


def test_similar_link_sets_excludes_pairs_sharing_only_navigation_links(spark):
    n_pages = 40_000
    adjacency = {page: [0, 1, 2, 3, 4, page + 1] for page in range(5, n_pages)}
    graph = create_graph(
        spark, {page: [] for page in range(n_pages + 1)} | adjacency | {7: adjacency[9]}
    )
    assert collect_sorted_rows(similarity.similar_link_sets(graph)) == [(7, 9, 1.0)]


def test_related_pages_are_exact_with_many_blocks_and_high_degree_pages(
    check, monkeypatch
):
    monkeypatch.setattr(similarity, "PAIRS_PER_BLOCK", 300)
    monkeypatch.setattr(similarity, "LISTS_PER_ASKER", 6)
    rng = random.Random(6)
    adjacency = {
        page: [0, *rng.sample(range(100), 30 if page < 3 else rng.randrange(8))]
        for page in range(100)
    }
    check(
        lambda graph: similarity.related_pages(graph, ordinary_targets=8),
        graph_sql.RELATED_PAGES,
        adjacency,
    )
