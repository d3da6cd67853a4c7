"""The link graph shared by the degree, rank and structure operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    xxhash64,
)

from linkflow.plans.scratch import reusable
from linkflow.plans.skew import skew_aware_join


@dataclass(frozen=True)
class LinkGraph:
    """A directed multigraph of pages.

    ``pages`` has one ``page_id`` per page. ``links`` has a row per link occurrence between two pages:
    ``src``, ``dst``, and ``pos``, which orders the links of one source. Duplicate links and self-links are kept,
    because each occurrence contributes its share of rank.
    """

    pages: DataFrame
    links: DataFrame
    is_reusable: bool = False

    @classmethod
    def from_edges(cls, vertices: DataFrame, edges: DataFrame) -> LinkGraph:
        """Build the graph on ``vertices``, dropping ``edges`` with an endpoint that is not a vertex."""
        pages = vertices.select("page_id")
        valid_dst_edges = skew_aware_join(
            edges, pages.toDF("dst"), "dst", "semi", spread_by=["src", "pos"]
        )
        links = skew_aware_join(
            valid_dst_edges,
            pages.toDF("src"),
            "src",
            "semi",
            spread_by=["pos"],
            keys_like=edges,
        )
        return cls(pages, links.select("src", "pos", "dst"))

    def reusable(self) -> LinkGraph:
        """Return the same graph, prepared for jobs that read its links more than once."""
        return (
            self
            if self.is_reusable
            else LinkGraph(self.pages, reusable(self.links), is_reusable=True)
        )

    def fingerprint(self) -> str:
        """Return a checksum of the pages and links that is independent of row order."""
        hashes = self.pages.select(xxhash64("page_id")).union(
            self.links.select(xxhash64("src", "dst"))
        )
        return "{}:{}".format(
            *hashes.agg(count("*"), F.sum(hashes[0].cast("decimal(28)"))).first()
        )

    def link_counts(self) -> DataFrame:
        """Count the ``links`` for each linked pair of ``src`` and ``dst``."""
        return self.links.groupBy("src", "dst").agg(count("*").alias("links"))

    def distinct_links(self) -> DataFrame:
        """Return the deduplicated ``src`` and ``dst`` pairs, excluding self-links."""
        return (
            self.links.filter(col("src") != col("dst")).select("src", "dst").distinct()
        )

    def neighbour_pairs(self) -> DataFrame:
        """Return the distinct undirected edges, excluding self-links, with the lower id as ``src``."""
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        return self.links.filter(col("src") != col("dst")).select(*endpoints).distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Swap the ``src`` and ``dst`` of every link."""
    return links.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return every link and its reverse in a single scan of ``links``."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(inline(array(forward, backward)), *other_columns)


def with_endpoint_labels(
    links: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` by joining ``labels``, whose columns are page id and label, in that order."""
    with_src_label = skew_aware_join(
        links, labels.toDF("src", "src_label"), "src", how, spread_by=["dst"]
    )
    return skew_aware_join(
        with_src_label,
        labels.toDF("dst", "dst_label"),
        "dst",
        how,
        spread_by=["src"],
        keys_like=links,
    )
