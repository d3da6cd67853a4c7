"""Queries on the degrees and the structure of the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators import (
    adjacency,
    components,
    cores,
    degrees,
    links,
    reachability,
    similarity,
)
from linkflow.queries.inputs import load_link_graph
from linkflow.sources.tables import GRAPH_EDGES, GRAPH_VERTICES


def degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each page."""
    return degrees.degree_table(load_link_graph(spark, data_dir))


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact min, max, mean, median and quintiles of in-degree and out-degree."""
    return degrees.degree_summary(degree_table(spark, data_dir)).drop("links")


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-degree and out-degree histograms, with the fraction of pages at or above each degree."""
    return degrees.degree_distribution(degree_table(spark, data_dir))


def approx_degree_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate in-degree and out-degree quintiles with a quantile sketch."""
    return degrees.approx_degree_quintiles(degree_table(spark, data_dir))


def adjacency_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's adjacency list of link targets, ordered by link position."""
    graph = load_link_graph(spark, data_dir)
    return adjacency.target_lists(graph.pages, graph.links)


def adjacency_forward_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's link targets in chunks of 1,000, for adjacency lists too large for one row."""
    return adjacency.target_chunks(load_link_graph(spark, data_dir))


def adjacency_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlink index: the sources linking to each page, in chunks of 1,000."""
    return adjacency.backlink_chunks(load_link_graph(spark, data_dir))


def link_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broken, duplicate, reciprocal and self-links per page, and flag dangling and orphan pages."""
    return links.link_health(
        GRAPH_VERTICES.load(spark, data_dir), GRAPH_EDGES.load(spark, data_dir)
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected components of the link graph."""
    return components.weak_components(load_link_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strongly connected components of the link graph, flagging rank traps."""
    return components.strong_components(load_link_graph(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's shortest-path distance from and to the home page."""
    return reachability.click_depth(load_link_graph(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages within one, two and three hops of each page."""
    return reachability.approx_reach(load_link_graph(spark, data_dir))


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's triangle count and local clustering coefficient."""
    return similarity.link_triangles(load_link_graph(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related pages for each page, ranked by co-citation count."""
    return similarity.related_pages(load_link_graph(spark, data_dir))


def similar_link_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of pages whose target sets have high Jaccard similarity."""
    return similarity.similar_link_sets(load_link_graph(spark, data_dir))


def link_set_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with duplicate target sets, one row per page rather than per pair."""
    return similarity.link_set_copies(
        load_link_graph(spark, data_dir).distinct_links()
    ).filter("copies > 1")


def link_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's core number from the k-core decomposition, with 0 for isolated pages."""
    return cores.link_cores(load_link_graph(spark, data_dir))
