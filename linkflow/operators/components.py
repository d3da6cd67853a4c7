"""Weakly and strongly connected components of the link graph."""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    every,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from linkflow.operators.degrees import degree_table
from linkflow.operators.graph import (
    LinkGraph,
    symmetrize_links,
    with_endpoint_labels,
    reverse_links,
)
from linkflow.operators.spreading import propagate_minimum, propagate_labels_bounded
from linkflow.plans.overlap import run_concurrently
from linkflow.plans.scratch import release_staged, reusable, stage, stage_and_measure
from linkflow.plans.sizes import is_small
from linkflow.plans.skew import skew_aware_join

MIN_LABEL = -(2**63)


def weak_components(graph: LinkGraph) -> DataFrame:
    """Return each page's weakly connected ``component`` (its minimum page id) and ``component_size``.

    Uses randomized contraction (after Bögeholz, Brand and Todor, 2020): each round groups the pages by the minimum
    hash within a few hops and contracts every group to one vertex. This shrinks any graph by a constant factor, so
    the number of rounds is logarithmic in the graph's size and does not depend on its diameter.
    """

    def compose_mappings(acc: DataFrame, mapping: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            mapping, acc.toDF("group", "final"), "group", spread_by=["page_id"]
        )
        return joined.select("page_id", col("final").alias("group"))

    labels = reusable(reduce(compose_mappings, reversed(_contract_graph(graph))))
    return skew_aware_join(
        labels, _summarize_components(labels), "group", spread_by=["page_id"]
    ).drop("group")


def build_region_hierarchy(graph: LinkGraph) -> DataFrame:
    """Return each page's ``regions``: its nested clusters of nearby pages, from its weak component to the smallest.

    Sorting by ``regions`` makes the pages of every region contiguous. Range-partitioning that order into blocks
    therefore cuts few edges of a long, thin graph, regardless of the page ids.
    """

    def append_level(acc: DataFrame, mapping: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            mapping, acc.toDF("group", "regions"), "group", spread_by=["page_id"]
        )
        return joined.select(
            "page_id", array_append("regions", col("group")).alias("regions")
        )

    *lower_levels, top_level = _contract_graph(graph)
    return reduce(
        append_level,
        reversed(lower_levels),
        top_level.select("page_id", array("group").alias("regions")),
    )


def strong_components(graph: LinkGraph) -> DataFrame:
    """Return each page's strongly connected ``component`` (its minimum page id) and ``component_size``.

    A component is a ``rank_trap`` if it has internal links but no outgoing ones, so rank flows in and never out.
    """
    edges = stage(graph.links.select("src", "dst").distinct())
    cyclic = _find_cyclic_components(
        graph.pages, edges.filter(col("src") != col("dst"))
    )
    singleton = struct(lit(0).alias("sweep"), col("page_id").alias("label"))
    groups = stage(
        graph.pages.join(cyclic, "page_id", "left").withColumn(
            "group", coalesce("group", singleton)
        )
    )

    trap_flags = (
        with_endpoint_labels(edges, groups)
        .groupBy(col("src_label").alias("group"))
        .agg(every(col("src_label") == col("dst_label")).alias("rank_trap"))
    )
    components = (
        _summarize_components(groups)
        .join(trap_flags, "group", "left")
        .fillna({"rank_trap": False})
    )
    return skew_aware_join(groups, components, "group", spread_by=["page_id"]).drop(
        "group"
    )


def _contract_graph(graph: LinkGraph) -> list[DataFrame]:
    """Return one ``page_id`` to ``group`` mapping per round; later rounds map the groups of the previous round."""
    nodes = graph.pages
    edges = stage(graph.neighbour_pairs())
    mappings = []
    while True:
        # The hash is injective on 64-bit integers, so a hash value can serve as its group's id in the next round.
        groups, is_complete = propagate_labels_bounded(
            nodes.withColumn("value", xxhash64("page_id")), symmetrize_links(edges)
        )
        mappings.append(stage(groups.toDF("page_id", "group")))
        if is_complete:
            break
        nodes = mappings[-1].select(col("group").alias("page_id")).distinct()
        contracted_edges = (
            with_endpoint_labels(edges, mappings[-1])
            .select("src_label", "dst_label")
            .toDF("src", "dst")
        )
        previous_edges = edges
        edges = stage(LinkGraph(nodes, contracted_edges).neighbour_pairs())
        release_staged(previous_edges)
    release_staged(edges)
    return mappings


def _summarize_components(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(
        F.min("page_id").alias("component"), count("*").alias("component_size")
    )


def _find_cyclic_components(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Assign a ``group`` to every page on a cycle; two pages share one if and only if they are mutually reachable.

    Each sweep assigns distinct random labels and propagates the minimum label both forward and backward. A page
    whose two minimums match is in the same component as the page that label came from. Pages that differ in
    either minimum cannot share a component, so the links between them are pruned, which greatly shrinks the next
    sweep's input. The pivot, the page with the highest ``min(in_degree, out_degree)``, gets the lowest label so
    that the giant component is resolved first.
    """
    resolved = [
        pages.select(
            "page_id", lit(None).cast("struct<sweep: int, label: long>").alias("group")
        ).limit(0)
    ]
    to_release = []
    for sweep in itertools.count(1):
        min_degree = least("in_degree", "out_degree")
        candidates, metrics = stage_and_measure(
            degree_table(LinkGraph(pages.limit(0), links)).filter(min_degree > 0),
            busiest=max_by("page_id", struct(min_degree, "page_id")),
        )
        if metrics["busiest"] is None:
            release_staged(candidates, *to_release)
            return reduce(DataFrame.unionByName, resolved)

        # For a fixed sweep the hash is injective on 64-bit ids, as is the XOR that gives the pivot the lowest label.
        page_hash = xxhash64(lit(sweep), "page_id")
        pivot = lit(metrics["busiest"]).cast("long")
        label = page_hash.bitwiseXOR(xxhash64(lit(sweep), pivot)).bitwiseXOR(
            lit(MIN_LABEL)
        )
        if sweep == 1 and not is_small(links):
            # Label only the pivot, so each link of the unpruned graph propagates a value once instead of repeatedly.
            label = when(col("page_id") == pivot, label)
        labels = _propagate_min_labels_bidirectional(
            candidates.select("page_id", label.alias("value")), links
        )

        labels_match = coalesce(col("upstream") == col("downstream"), lit(False))
        group = struct(lit(sweep).alias("sweep"), col("upstream").alias("label"))
        resolved.append(
            stage(labels.filter(labels_match).select("page_id", group.alias("group")))
        )
        unresolved = labels.filter(~labels_match).select(
            "page_id", struct("upstream", "downstream")
        )
        links = stage(
            with_endpoint_labels(links, unresolved)
            .filter(col("src_label") == col("dst_label"))
            .select("src", "dst")
        )
        release_staged(candidates, labels, *to_release)
        to_release = [links]


def _propagate_min_labels_bidirectional(
    labels: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each page's minimum ``upstream`` and ``downstream`` label in the subgraph induced by ``labels``."""
    subgraph = stage(with_endpoint_labels(links, labels).select("src", "dst"))
    upstream, downstream = run_concurrently(
        links.sparkSession,
        lambda: propagate_minimum(labels, subgraph),
        lambda: propagate_minimum(labels, reverse_links(subgraph)),
    )
    min_labels = stage(
        upstream.toDF("page_id", "upstream").join(
            downstream.toDF("page_id", "downstream"), "page_id"
        )
    )
    release_staged(subgraph, upstream, downstream)
    return min_labels
