"""Minimum-value propagation along links, the core of both shortest paths and connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when, xxhash64

from linkflow.operators.degrees import degree_table
from linkflow.operators.graph import LinkGraph, with_endpoint_labels
from linkflow.plans.relay import LinkPropagator
from linkflow.plans.scratch import (
    release_staged,
    stage,
    stage_and_measure,
    stage_result,
)
from linkflow.plans.sizes import is_small
from linkflow.plans.skew import skew_aware_join

# Number of steps that run as one Spark job between two checkpoints.
STEPS_PER_CHECKPOINT = 4
# Checkpoints per phase. On a large graph, converged pages are pruned after each phase.
STINTS = (2, 2, 4)
# Chain contraction starts if propagation has not converged after all phases.
CHECKPOINTS_BEFORE_SHORTCUTS = sum(STINTS)


def propagate_minimum(
    values: DataFrame, links: DataFrame, link_length: int = 0
) -> DataFrame:
    """Lower each page's ``value`` to the minimum, over all paths into it, of the start value plus the path length.

    ``values`` has a row for every page, null where a page has no initial value; ``links`` is a materialized table
    of distinct ``src`` and ``dst`` without self-links. Length 0 propagates labels, and length 1 computes
    distances. Only pages whose value has just decreased send it to their neighbours.

    A value advances one link per step, which is too slow on a chain of thousands of pages, such as a paginated
    archive. If convergence is slow, chains are contracted by removing pages and linking their neighbours directly,
    which shortens every chain by a constant factor per pass. The removed pages are backfilled at the end.
    The result is staged, and all intermediate data is removed from the scratch directory.
    """
    return stage_result(
        links.sparkSession,
        lambda: _spread(*_prepare_propagation(values, links, link_length)),
    )


def propagate_labels_bounded(
    labels: DataFrame, links: DataFrame
) -> tuple[DataFrame, bool]:
    """Propagate labels like :func:`propagate_minimum` for a limited number of steps; also return whether they converged."""
    state, min_active_value = _relax(
        *_prepare_propagation(labels, links, link_length=0), checkpoints=STINTS[0]
    )
    return state.drop("fresh"), min_active_value is None


def _spread(pages: DataFrame, state: DataFrame, links: DataFrame) -> DataFrame:
    converged_states, staged_links = [], []

    def replace_staged_links(new_links: DataFrame) -> DataFrame:
        release_staged(*staged_links)
        staged_links[:] = [new_links]
        return new_links

    for checkpoints in [CHECKPOINTS_BEFORE_SHORTCUTS] if is_small(links) else STINTS:
        state, min_active_value = _relax(pages, state, links, checkpoints)
        if min_active_value is None:
            break
        # No later message can be below the minimum active value, so these pages neither change nor send again.
        is_converged = coalesce(
            ~col("fresh") & (col("value") <= min_active_value), lit(False)
        )
        converged_states.append(state.filter(is_converged))
        state = stage(state.filter(~is_converged))
        pages = state.select("page_id")
        links = replace_staged_links(
            stage(
                with_endpoint_labels(links, state.drop("value")).select(
                    "src", "dst", "length"
                )
            )
        )

    backfill_links = []
    while min_active_value is not None:
        contraction = _shorten_chains(state, links)
        if contraction is not None:
            contracted_links, links_into_bypassed = contraction
            links = replace_staged_links(contracted_links)
            backfill_links.append(links_into_bypassed)
        state, min_active_value = _relax(
            pages, state, links, 1 if contraction else CHECKPOINTS_BEFORE_SHORTCUTS
        )

    state = reduce(DataFrame.union, converged_states, state).drop("fresh")
    stale_states = []
    for links_into_bypassed in reversed(backfill_links):
        with_src_values = skew_aware_join(
            links_into_bypassed, state.toDF("src", "value"), "src", spread_by=["dst"]
        )
        messages = with_src_values.select("dst", col("value") + col("length"))
        state = stage(
            state.union(messages).groupBy("page_id").agg(F.min("value").alias("value"))
        )
        release_staged(links_into_bypassed, *stale_states)
        stale_states = [state]
    return state


def _prepare_propagation(
    values: DataFrame, links: DataFrame, link_length: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the page ids, the initial state with active (not yet sent) values flagged ``fresh``, and the weighted links."""
    return (
        values.select("page_id"),
        values.select(
            "page_id",
            col("value").cast("long"),
            col("value").isNotNull().alias("fresh"),
        ),
        links.select("src", "dst", lit(link_length).cast("long").alias("length")),
    )


def _relax(
    pages: DataFrame, state: DataFrame, links: DataFrame, checkpoints: int
) -> tuple[DataFrame, int | None]:
    """Relax links until convergence or the ``checkpoints`` limit; return the state and the minimum active value, if any."""
    # A self-link for each page, marked by a null length, carries its current value into the same aggregate.
    self_links = pages.select(
        col("page_id").alias("src"),
        col("page_id").alias("dst"),
        lit(None).alias("length"),
    )
    is_self_link = col("length").isNull()
    current = F.min(when(is_self_link, col("value")))
    incoming = F.min(col("value") + col("length"))
    update_aggs = least(current, incoming).alias("value"), coalesce(
        incoming < current, incoming.isNotNull()
    ).alias("fresh")
    should_send = is_self_link | col("fresh")
    target = col("dst").alias("page_id")

    with LinkPropagator(links.union(self_links), attributes=["length"]) as propagator:
        for _ in range(checkpoints):
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    propagator.carry(state)
                    .filter(should_send)
                    .groupBy(target)
                    .agg(*update_aggs)
                )
            state, metrics = propagator.checkpoint(
                state, lowest=F.min(when(col("fresh"), col("value")))
            )
            if metrics["lowest"] is None:
                break
    return state, metrics["lowest"]


def _shorten_chains(
    state: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Bypass an independent set of inactive pages with in- and out-degree 1 or 2; the link count never increases.

    Returns the contracted links and the original links into the bypassed pages, or None if no page qualifies.
    """
    degrees = degree_table(LinkGraph(state.select("page_id"), links))
    candidates = degrees.filter(
        col("in_degree").between(1, 2) & col("out_degree").between(1, 2)
    ).select("page_id")
    candidates, metrics = stage_and_measure(
        candidates.join(state.filter("fresh"), "page_id", "anti"), pages=count("*")
    )
    if not metrics["pages"]:
        release_staged(candidates)
        return None

    # Two adjacent pages cannot both be bypassed. A hash that varies between passes decides which one is retained.
    candidate_links = with_endpoint_labels(
        links, candidates.withColumn("lot", xxhash64(lit(metrics["pages"]), "page_id"))
    )
    retained_id = when(col("src_label") < col("dst_label"), col("src")).otherwise(
        col("dst")
    )
    bypassed = stage(
        candidates.join(
            candidate_links.select(retained_id.alias("page_id")).distinct(),
            "page_id",
            "anti",
        )
    )

    flagged_links = stage(
        with_endpoint_labels(links, bypassed.withColumn("goes", lit(True)), "left")
    )
    in_links = stage(flagged_links.filter("dst_label").select("src", "dst", "length"))
    out_links = flagged_links.filter("src_label").select(
        col("src").alias("via"), "dst", col("length").alias("rest")
    )
    shortcuts = (
        in_links.withColumnRenamed("dst", "via")
        .join(out_links, "via")
        .filter(col("src") != col("dst"))
        .select("src", "dst", col("length") + col("rest"))
    )
    unchanged_links = flagged_links.filter(
        coalesce("src_label", "dst_label").isNull()
    ).select("src", "dst", "length")
    contracted_links = stage(
        unchanged_links.union(shortcuts)
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )
    release_staged(candidates, bypassed, flagged_links)
    return contracted_links, in_links
