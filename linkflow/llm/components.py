"""Distributed connected components over an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from linkflow.llm.tasks import Batches, Columns, map_batches
from linkflow.plans.scratch import stage, stage_result
from linkflow.plans.skew import skew_aware_join

# Each edge points from a node to one with a lower id.
EDGE_SCHEMA = "node long, root long"
EDGE_BATCH_SIZE = 1_000_000

Edges = tuple[np.ndarray, np.ndarray]


def find_connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest id in its component. Roots themselves have no row.

    Each iteration contracts bounded batches of edges within tasks. Until the result is a forest of stars, a
    large-star and a small-star step follow (Kiveris et al., 2014), so long paths converge in few iterations.
    """
    spark, edges = edges.sparkSession, stage(edges)

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        return contract_edges(
            ((batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches),
            batch_size,
        )

    while True:
        stars = stage(
            map_batches(
                edges.coalesce(1 + edges.count() // batch_size),
                contract_partition,
                EDGE_SCHEMA,
            )
        )
        if _has_converged(stars):
            return stars
        edges = stage_result(spark, lambda: _small_star(stage(_large_star(stars))))


def contract_edges(
    edges: Iterable[Edges], batch_size: int = EDGE_BATCH_SIZE
) -> Iterator[Columns]:
    """Contract each batch of about ``batch_size`` edges to at most one edge per node, preserving connectivity."""
    buffer, n_buffered = [], 0
    for endpoints in edges:
        buffer.append(np.stack(endpoints))
        n_buffered += len(endpoints[0])
        if n_buffered >= batch_size:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(endpoints: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(endpoints.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parents != np.arange(len(nodes))
    return {"node": nodes[is_non_root], "root": nodes[parents[is_non_root]]}


def _has_converged(edges: DataFrame) -> bool:
    """Check that the edges form a forest of stars: no node has multiple roots, and no root has an outgoing edge."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(1), "root", lit(0)).alias("node", "roots")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("links")
    )
    return degrees.filter((col("roots") > 0) & (col("links") > 1)).count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        edges,
        _min_root_per_node(edges).toDF("root", "lowest"),
        "root",
        "left",
        spread_by=["node"],
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = skew_aware_join(
        edges, _min_root_per_node(edges), "node", spread_by=["root"]
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()
