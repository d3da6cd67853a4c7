"""Loaders for the inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators.corpus import scan_raw_pages
from linkflow.operators.graph import LinkGraph
from linkflow.operators.requests import classify_requests, resolve_request_fields
from linkflow.sources.tables import (
    GRAPH_EDGES,
    GRAPH_VERTICES,
    SITE_OBJECTS,
    WEB_REQUESTS,
)


def load_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages from the site objects table for link extraction."""
    return scan_raw_pages(SITE_OBJECTS.load(spark, data_dir))


def load_link_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Load the link graph from the vertex and edge tables."""
    return LinkGraph.from_edges(
        GRAPH_VERTICES.load(spark, data_dir), GRAPH_EDGES.load(spark, data_dir)
    )


def load_resolved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web requests and add their derived fields."""
    return resolve_request_fields(WEB_REQUESTS.load(spark, data_dir))


def load_classified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web requests and classify their outcomes against the site objects table."""
    return classify_requests(
        WEB_REQUESTS.load(spark, data_dir), SITE_OBJECTS.load(spark, data_dir)
    )
