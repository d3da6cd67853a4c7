"""Iterative centrality measures for the link graph: converged PageRank and HITS (hubs and authorities)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from linkflow.functions.numbers import coalesce_zero, safe_divide
from linkflow.operators.degrees import out_degrees
from linkflow.operators.graph import LinkGraph, reverse_links
from linkflow.operators.rank import DAMPING
from linkflow.plans.blocks import PageBlocks, Pages, folding
from linkflow.plans.scratch import (
    release_staged,
    eager_shuffle_cleanup,
    stage,
    stage_and_measure,
)

# Number of propagation steps run as a single Spark job between checkpoints.
STEPS_PER_CHECKPOINT = 8
# Contributions are rounded only if the per-step relative tolerance exceeds this. Rounding to 11 digits is 1000x finer.
ROUNDING_TOLERANCE = 1e-8


def converged_pagerank(
    graph: LinkGraph,
    teleport_weights: DataFrame | None = None,
    max_error: float = 1e-3,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank (Page, Brin, Motwani and Winograd, 1999) to convergence, returning ``weight`` and ``score`` per page.

    Teleport probability and the rank of dangling pages are distributed in proportion to ``weight``. Scores sum to 1.

    By default the weights are uniform, and ``max_error`` bounds the relative error of every score. For personalized
    PageRank, pass ``teleport_weights`` with ``page_id`` and an unnormalized ``weight``; missing pages get 0. Scores
    can then be arbitrarily close to 0, so ``max_error`` bounds the L1 error instead.

    Scores are computed as a power series: the sum of the rank reaching a page 0, 1, 2, ... steps after a teleport.
    Redistributing dangling rank by the same weights scales all scores equally, so it is deferred to the final
    normalization and no global aggregation is needed between steps. The first few terms sum to an initial delta,
    and each later delta is the previous one propagated by the same number of steps. This gives both error bounds:

    * if a delta is at most some fraction of the initial delta on every page, the sum of all later deltas is at
      most that fraction of the exact score on every page;
    * the total of each delta is at most ``damping ** STEPS_PER_CHECKPOINT`` times that of the previous one.
    """
    if not (0 <= damping < 1 and 0 < max_error < 1):
        raise ValueError("damping must lie in [0, 1) and max_error in (0, 1)")
    pages = _with_teleport_weights(graph.pages, teleport_weights)
    links = graph.reusable().links.select("src", "dst")
    pages = stage(
        pages.join(out_degrees(links), "page_id", "left").fillna(0, ["out_degree"])
    )
    decay = damping**STEPS_PER_CHECKPOINT

    def compute_contributions(block: Pages) -> np.ndarray:
        return block.pop("value") * damping / np.maximum(block["out_degree"], 1)

    make_step = partial(
        folding,
        compute_contributions,
        backwards=True,
        rounded=max_error * (1 - damping) > ROUNDING_TOLERANCE,
    )
    propagate_step = make_step(lambda _, sums: {"value": sums})
    teleport_step = make_step(lambda block, sums: {"value": sums + block["weight"]})

    with eager_shuffle_cleanup(links.sparkSession), _build_reversed_blocks(
        links
    ) as blocks:
        initial_ranks = pages.select(
            "page_id", "out_degree", "weight", col("weight").alias("value")
        )
        delta = blocks.run(
            initial_ranks,
            [teleport_step] * (STEPS_PER_CHECKPOINT - 1),
            "page_id long, value double",
        )
        initial_state = pages.join(delta, "page_id").withColumns(
            {"first": col("value"), "score": col("value")}
        )
        state, _ = blocks.stage(initial_state, pages=count("*"))

        while True:
            previous_state, delta = state, state.select(
                "page_id", "out_degree", "value"
            )
            delta = blocks.run(
                delta,
                [propagate_step] * STEPS_PER_CHECKPOINT,
                "page_id long, value double",
            )
            with_delta = state.drop("value").join(delta.hint("merge"), "page_id")
            state, metrics = blocks.stage(
                with_delta.withColumn("score", col("score") + col("value")),
                score=F.sum("score"),
                of_total=safe_divide(F.sum("value"), F.sum("score")),
                of_first=coalesce_zero(F.max(try_divide("value", "first"))),
            )
            release_staged(previous_state)
            if teleport_weights is None:
                has_converged = metrics["of_first"] <= max_error / (1 + max_error)
            else:
                has_converged = (
                    2 * metrics["of_total"] * decay / (1 - decay) <= max_error
                )
            if has_converged:
                return state.select(
                    "page_id",
                    "weight",
                    safe_divide("score", lit(metrics["score"])).alias("score"),
                )


def hubs_and_authorities(graph: LinkGraph, iterations: int = 20) -> DataFrame:
    """Compute HITS ``hub`` and ``authority`` scores (Kleinberg, 1999). Each sums to 1, or is all 0 without links.

    Hub scores start at 1. Each iteration sets a page's authority to the sum of hub scores over its in-links, then its
    hub score to the sum of authorities over its out-links. Both steps are linear, so normalization is needed only at
    checkpoints.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, got {iterations}")
    links = graph.reusable().links.select("src", "dst")
    authority_step = folding(
        lambda block: block.pop("hub"),
        lambda _, sums: {"authority": sums},
        backwards=True,
    )
    hub_step = folding(
        lambda block: block.pop("authority"), lambda _, sums: {"hub": sums}
    )
    final_hub_step = folding(
        lambda block: block["authority"], lambda _, sums: {"hub": sums}
    )
    sum_exprs = {name: coalesce_zero(F.sum(name)) for name in ("hub", "authority")}

    scores = graph.pages.withColumn("hub", lit(1.0))
    to_release = []
    interval = STEPS_PER_CHECKPOINT // 2
    with eager_shuffle_cleanup(links.sparkSession), _build_reversed_blocks(
        links
    ) as blocks:
        for completed in range(0, iterations, interval):
            steps = [authority_step, hub_step] * (
                min(interval, iterations - completed) - 1
            ) + [authority_step, final_hub_step]
            hubs = scores.select("page_id", "hub")
            staged, totals = blocks.stage(
                blocks.run(hubs, steps, "page_id long, hub double, authority double"),
                **sum_exprs,
            )
            release_staged(*to_release)
            scores, to_release = staged.withColumns(
                {name: safe_divide(name, lit(totals[name])) for name in sum_exprs}
            ), [staged]
    return scores


def _build_reversed_blocks(links: DataFrame) -> PageBlocks:
    """Build blocks from the reversed links. Links share targets more often than sources, giving fewer partial sums."""
    return PageBlocks(reverse_links(links))


def _with_teleport_weights(
    pages: DataFrame, teleport_weights: DataFrame | None
) -> DataFrame:
    """Add a ``weight`` normalized to sum to 1 over ``pages``, falling back to uniform if no page has any weight."""
    if teleport_weights is None:
        weighted = pages.withColumn("weight", lit(1))
    else:
        weighted = pages.join(
            teleport_weights.select("page_id", "weight"), "page_id", "left"
        )
    weighted, totals = stage_and_measure(
        weighted, pages=count("*"), weight=F.sum("weight")
    )
    normalized = (
        coalesce_zero("weight") / totals["weight"]
        if totals["weight"]
        else lit(1 / max(totals["pages"], 1))
    )
    return weighted.withColumn("weight", normalized.cast("double"))
