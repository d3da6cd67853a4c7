"""K-core decomposition, which separates the densely linked pages of a site from its periphery."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from linkflow.functions.numbers import floor_div, coalesce_zero
from linkflow.operators.components import build_region_hierarchy, weak_components
from linkflow.operators.graph import LinkGraph, symmetrize_links, with_endpoint_labels
from linkflow.plans.blocks import (
    MAX_LINKS_PER_BLOCK,
    Block,
    Mail,
    PageBlocks,
    Pages,
    Step,
    tally,
)
from linkflow.plans.ordered import with_running_total
from linkflow.plans.scratch import (
    release_staged,
    eager_shuffle_cleanup,
    stage,
    stage_and_measure,
    stage_result,
)
from linkflow.plans.skew import skew_aware_join

STEPS_PER_CHECKPOINT = 8
# If the bounds have not converged after this many checkpoints, switch from hash-partitioned to locality-based blocks.
CHECKPOINTS_BEFORE_BLOCKS = 6
# Target edge count of a locality-based block. A block has fewer than twice this many, excluding those of hot pages.
TIES_PER_BLOCK = MAX_LINKS_PER_BLOCK

# A page's core number lies between ``floor`` (lower bound) and ``bound`` (upper bound). ``ties`` counts its active
# edges, and ``sure`` counts the additional neighbours that are known to stay above its upper bound.
_STATE_SCHEMA = "page_id long, bound long, floor long, sure long, ties long"


def link_cores(graph: LinkGraph) -> DataFrame:
    """Return each page's ``neighbours`` count, ``core`` number and ``core_size`` (pages in that core or higher).

    The k-core is the largest subgraph in which every page has at least k neighbours, and a page's core number is
    the highest k whose core contains it. Link direction, duplicate links and self-links are ignored.

    A path of degree-2 pages is either entirely inside a core or entirely outside it. Each such path is therefore
    first contracted to one vertex, so a paginated archive of any length takes one step instead of one per page.
    Wider chains, such as an archive whose pages link to the next two, are peeled from their ends. This runs inside
    tasks, one block of nearby pages at a time, so the step count scales with the number of blocks, not of pages.
    """

    def compute_page_cores() -> DataFrame:
        edges = stage(symmetrize_links(graph.neighbour_pairs()))
        degrees = stage(
            edges.groupBy(col("src").alias("page_id")).agg(
                count("*").alias("neighbours")
            )
        )
        path_pages = degrees.filter(col("neighbours") == 2)
        paths = weak_components(
            LinkGraph(
                path_pages.select("page_id"), with_endpoint_labels(edges, path_pages)
            )
        )
        node = coalesce("component", "page_id").alias("node")
        nodes = stage(
            degrees.join(paths, "page_id", "left").select("page_id", node, "neighbours")
        )

        contracted_edges = (
            with_endpoint_labels(edges, nodes.select("page_id", "node"))
            .select("src_label", "dst_label")
            .toDF("src", "dst")
        )
        cores = _compute_core_numbers(
            stage(contracted_edges.filter(col("src") != col("dst")))
        ).toDF("node", "core")
        # A path that forms a cycle has no edges left after contraction and is a 2-core by itself.
        core = coalesce("core", "neighbours", lit(0)).cast("int").alias("core")
        joined = graph.pages.join(
            skew_aware_join(nodes, cores, "node", "left", spread_by=["page_id"]),
            "page_id",
            "left",
        )
        return joined.select(
            "page_id", coalesce_zero("neighbours").alias("neighbours"), core
        )

    with eager_shuffle_cleanup(graph.pages.sparkSession):
        page_cores = stage_result(graph.pages.sparkSession, compute_page_cores)
    # There are fewer than sqrt(2 * links) distinct core numbers, so an unpartitioned window is safe.
    core_desc_window = Window.orderBy(desc("core"))
    sizes = (
        page_cores.groupBy("core")
        .count()
        .select("core", F.sum("count").over(core_desc_window).alias("core_size"))
    )
    return skew_aware_join(
        page_cores, stage(sizes), "core", spread_by=["page_id"]
    ).select(*page_cores.columns, "core_size")


def _compute_core_numbers(ties: DataFrame) -> DataFrame:
    """Start from the degrees and lower each to the h-index of its neighbours until convergence (Lü et al., 2016)."""
    degrees = ties.groupBy(col("src").alias("page_id")).count()
    state = stage(
        degrees.selectExpr(
            "page_id", "count AS bound", "0L AS floor", "0L AS sure", "count AS ties"
        )
    )
    checkpoints = itertools.count(1)
    block_assignments = None
    use_locality = False
    result = None
    while True:
        state, floor, needs_locality = _tighten_bounds(
            state, ties, block_assignments, checkpoints
        )
        state_with_floor = state.withColumn("floor", lit(floor).cast("long"))
        converged = state_with_floor.filter(col("floor").isNull()).select(
            "page_id", "bound"
        )
        result = converged if result is None else result.union(converged)
        if floor is None:
            return stage(result)
        previous_edges, (state, ties, edge_count) = ties, _build_active_subgraph(
            state_with_floor, ties
        )
        release_staged(previous_edges)
        use_locality |= needs_locality
        if edge_count <= TIES_PER_BLOCK:
            block_assignments = state.select("page_id", lit(0).alias("block"))
        elif use_locality:
            block_assignments = _assign_locality_blocks(ties, state)


def _tighten_bounds(
    state: DataFrame,
    ties: DataFrame,
    block_assignments: DataFrame | None,
    checkpoints: Iterator[int],
) -> tuple[DataFrame, Column | None, bool]:
    """Iterate until the bounds converge, few edges remain active, or locality-based blocks are needed.

    Returns the updated state, the :func:`_floor` of the pages that are still active (None if there are none), and
    whether to switch to locality-based blocks. Releases the staged input ``state``.
    """
    step = _make_h_index_step()
    with PageBlocks(ties, block_assignments) as blocks:
        while True:
            steps = [step] * (STEPS_PER_CHECKPOINT if blocks.count > 1 else 2)
            updated = blocks.run(
                state.drop("before"), steps, f"{_STATE_SCHEMA}, before long"
            )
            previous_state, (state, metrics) = state, blocks.stage(
                updated, ties=F.sum("ties")
            )
            release_staged(previous_state)
            floor = _floor(state)
            if floor is None:
                return state, None, False
            needs_locality = next(checkpoints) == CHECKPOINTS_BEFORE_BLOCKS
            active_edge_count = (
                state.filter(floor.isNotNull())
                .agg(coalesce_zero(F.sum("ties")))
                .first()[0]
            )
            if (
                needs_locality
                or 2 * active_edge_count < metrics["ties"]
                or active_edge_count <= TIES_PER_BLOCK
            ):
                return state, floor, needs_locality


def _floor(state: DataFrame) -> Column | None:
    """Return a column with each page's lower bound (null once converged), or None if the last step changed nothing.

    If no bound just dropped below a given level, the pages at or above it support each other and will stay there.
    """
    # There are fewer than sqrt(2 * edges) distinct bounds, so they are safe to collect.
    decreases = state.filter("bound < before").groupBy("bound").max("before").collect()
    ranges = []
    for low, high in sorted(decreases):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    return (
        coalesce(
            *(when(col("bound").between(low + 1, high), low) for low, high in ranges)
        )
        if ranges
        else None
    )


def _build_active_subgraph(
    state_with_floor: DataFrame, ties: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Return the pages with a non-null ``floor``, the edges between pages with the same floor, and the edge count."""
    active = state_with_floor.filter(col("floor").isNotNull())
    incoming = skew_aware_join(
        ties,
        active.selectExpr("page_id AS dst", "floor AS own"),
        "dst",
        spread_by=["src"],
    )
    src_state = state_with_floor.selectExpr("page_id AS src", "floor", "bound")
    supporting = skew_aware_join(
        incoming, src_state, "src", spread_by=["dst"], keys_like=ties
    ).filter("bound > own")
    supporting = stage(supporting.selectExpr("src", "dst", "floor <=> own AS is_open"))
    counts = supporting.groupBy(col("dst").alias("page_id")).agg(
        count_if("is_open").alias("open"), count_if(~col("is_open")).alias("more")
    )
    with_counts = active.join(counts.hint("merge"), "page_id", "left").fillna(
        0, ["open", "more"]
    )
    state = stage(
        with_counts.selectExpr(
            "page_id", "bound", "floor", "sure + more AS sure", "open AS ties"
        )
    )
    ties, metrics = stage_and_measure(
        supporting.filter("is_open").select("src", "dst"), ties=count("*")
    )
    release_staged(supporting)
    return state, ties, metrics["ties"]


def _assign_locality_blocks(ties: DataFrame, state: DataFrame) -> DataFrame:
    """Assign each page a ``block`` so that few edges of a long, thin graph are cut. Affects only partitioning."""

    def assign_blocks() -> DataFrame:
        # Exclude hubs: an index page is adjacent to every page of an archive, so it says nothing about locality.
        non_hubs = state.filter(col("ties") <= 2 * col("bound")).select(
            "page_id", "bound"
        )
        regions = build_region_hierarchy(
            LinkGraph(state.select("page_id"), with_endpoint_labels(ties, non_hubs))
        )
        with_regions = stage(
            state.select("page_id", "ties").join(regions.hint("merge"), "page_id")
        )
        weight = least(greatest("ties", lit(1)), lit(TIES_PER_BLOCK))
        with_offsets = with_running_total(
            with_regions, [], ["regions", "page_id"], weight, "ties_before"
        )
        return with_offsets.select(
            "page_id", floor_div(col("ties_before"), lit(TIES_PER_BLOCK)).alias("block")
        )

    return stage_result(ties.sparkSession, assign_blocks)


def _make_h_index_step() -> Step:
    """Build a step that lowers each block's bounds to local convergence, holding other blocks' bounds fixed."""

    def converge_block(block: Block, pages: Pages, messages: Mail) -> Pages:
        received = block.hear(messages)
        incoming = block.incoming
        bounds = pages["bound"].copy()
        fixed_support = pages["sure"]
        neighbour_bounds = received.rows[:, 0].astype(np.int32)[received.by_slot]
        offsets = np.cumsum(incoming.counts) - incoming.counts
        slot_to_page = np.full(len(neighbour_bounds), -1)
        page_to_slot = np.full(len(bounds), -1)
        local_slots = incoming.slots_of(block.number)
        local_pages = incoming.known_to(block.number)
        slot_to_page[local_slots], page_to_slot[local_pages] = local_pages, np.arange(
            local_slots.start, local_slots.stop
        )

        def compute_h_index(
            page_indices: np.ndarray,
            group_ids: np.ndarray,
            values: np.ndarray,
            counts: np.ndarray,
        ) -> np.ndarray:
            """For each page in ``page_indices``, return the highest h such that h neighbours have a bound >= h."""
            group_ids, values, counts = tally(group_ids, values, counts)
            prefix_sums = np.append(0, np.cumsum(counts))
            h_index = fixed_support[page_indices]
            at_least = (
                prefix_sums[np.cumsum(np.bincount(group_ids))[group_ids]]
                - prefix_sums[:-1]
                + h_index[group_ids]
            )
            np.maximum.at(h_index, group_ids, np.minimum(at_least, values))
            return np.clip(h_index, pages["floor"][page_indices], bounds[page_indices])

        # The block stores no edges for a hot page, so its bound is updated only once per step.
        (hot_pages, rows, counts), with_edges, without_edges = (
            received.tallies,
            np.flatnonzero(incoming.counts),
            np.flatnonzero(incoming.counts == 0),
        )
        bounds[without_edges] = compute_h_index(
            without_edges,
            np.searchsorted(without_edges, hot_pages),
            received.rows[rows, 0],
            counts,
        )

        # A page's bound h must decrease once fewer than h of its neighbours have a bound >= h.
        is_supporting = neighbour_bounds[incoming.slots] >= np.repeat(
            bounds.astype(np.int32), incoming.counts
        )
        slack = np.full(len(bounds), np.inf)
        slack[with_edges] = (
            np.add.reduceat(is_supporting, offsets[with_edges], dtype=np.int32)
            + (fixed_support - bounds)[with_edges]
        )
        frontier = np.flatnonzero(slack < 0)
        while len(frontier := frontier[bounds[frontier] > pages["floor"][frontier]]):
            degrees = incoming.counts[frontier]
            group_ids = np.repeat(np.arange(len(frontier)), degrees)
            neighbour_slots = incoming.slots[
                np.arange(len(group_ids))
                + (offsets[frontier] - np.cumsum(degrees) + degrees)[group_ids]
            ]
            values, old_bounds = neighbour_bounds[neighbour_slots], bounds[frontier]
            bounds[frontier] = new_bounds = compute_h_index(
                frontier, group_ids, values, np.ones_like(group_ids)
            )
            slack[frontier] = (
                np.bincount(group_ids, values >= new_bounds[group_ids])
                + fixed_support[frontier]
                - new_bounds
            )
            neighbour_bounds[page_to_slot[frontier][page_to_slot[frontier] >= 0]] = (
                new_bounds[page_to_slot[frontier] >= 0]
            )
            neighbours = slot_to_page[neighbour_slots]
            affected = neighbours[
                (neighbours >= 0)
                & (new_bounds[group_ids] < bounds[neighbours])
                & (bounds[neighbours] <= old_bounds[group_ids])
            ]
            np.subtract.at(slack, affected, 1.0)
            frontier = np.unique(affected[slack[affected] < 0])
        return pages | {"bound": bounds, "before": pages["bound"]}

    return Step(lambda block, pages: block.tell(pages["bound"]), converge_block)
