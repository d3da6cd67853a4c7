"""Page in-degrees and out-degrees, and their distributions.

The summaries are computed from the degree histogram, which is always small: ``k`` distinct degrees require at
least ``k * (k - 1) / 2`` links, so even a trillion links yield fewer than 1.5 million distinct degrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    stack,
    struct,
    when,
)

from linkflow.functions.numbers import coalesce_zero, safe_divide
from linkflow.operators.graph import LinkGraph
from linkflow.operators.statistics import QUINTILE_PERCENTS, quintile_rows

DIRECTIONS = ("in", "out")


def out_degrees(links: DataFrame) -> DataFrame:
    """Return the ``out_degree`` of each page with at least one outgoing link."""
    return links.groupBy(col("src").alias("page_id")).agg(
        count("*").alias("out_degree")
    )


def in_degrees(links: DataFrame) -> DataFrame:
    """Return the ``in_degree`` of each page with at least one incoming link."""
    return links.groupBy(col("dst").alias("page_id")).agg(count("*").alias("in_degree"))


def degree_table(graph: LinkGraph, repeats: str | None = None) -> DataFrame:
    """Compute the ``in_degree`` and ``out_degree`` of every page, including zeros, in one scan and one shuffle.

    Each link row counts once, or is weighted by the column named in ``repeats``.
    """
    weight = (lit(1) if repeats is None else col(repeats)).alias("links")
    endpoints = graph.links.select(
        posexplode(array("src", "dst")).alias("end", "page_id"), weight
    )
    out_degree, in_degree = (
        F.sum(when(col("end") == position, col("links")).otherwise(0))
        for position in (0, 1)
    )
    return (
        endpoints.unionByName(graph.pages, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(in_degree.alias("in_degree"), out_degree.alias("out_degree"))
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Count the ``pages`` per ``direction`` and ``degree``."""
    unpivoted = degrees.select(
        stack(lit(2), lit("in"), "in_degree", lit("out"), "out_degree")
    )
    return (
        unpivoted.toDF("direction", "degree")
        .groupBy("direction", "degree")
        .agg(count("*").alias("pages"))
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Return the degree histogram with ``tail_share``, the fraction of pages with at least that degree."""
    direction_window = Window.partitionBy("direction")
    tail_count = F.sum("pages").over(direction_window.orderBy(desc("degree")))
    return degree_histogram(degrees).withColumn(
        "tail_share", tail_count / F.sum("pages").over(direction_window)
    )


def degree_summary(degrees: DataFrame) -> DataFrame:
    """Compute exact degree statistics, one row per ``direction``; all zeros for an empty graph."""

    def summarize_direction(direction: str) -> Column:
        matches_direction = col("direction") == direction
        degree = when(matches_direction, col("degree"))
        pages = when(matches_direction, col("pages"))
        quintiles = percentile(
            degree, [percent / 100 for percent in QUINTILE_PERCENTS], col("pages")
        )
        return struct(
            lit(direction).alias("direction"),
            coalesce_zero(F.sum(pages)).alias("pages"),
            coalesce_zero(F.sum(degree * pages)).alias("links"),
            coalesce_zero(F.min(degree)).alias("min_degree"),
            coalesce_zero(F.max(degree)).alias("max_degree"),
            safe_divide(F.sum(degree * pages), F.sum(pages)).alias("avg_degree"),
            coalesce_zero(percentile(degree, 0.5, col("pages"))).alias("median_degree"),
            coalesce(quintiles, lit([0.0] * len(QUINTILE_PERCENTS))).alias("quintiles"),
        )

    return (
        degree_histogram(degrees)
        .agg(array(*map(summarize_direction, DIRECTIONS)).alias("rows"))
        .select(inline("rows"))
    )


def approx_degree_quintiles(
    degrees: DataFrame, rank_error: float = 0.0001
) -> DataFrame:
    """Estimate degree quintiles with a mergeable sketch, within ``rank_error`` in rank; min and max are exact."""

    def estimate_quintiles(direction: str) -> Column:
        degree_col = f"{direction}_degree"
        inner_probabilities = [percent / 100 for percent in QUINTILE_PERCENTS[1:-1]]
        approx_quantiles = percentile_approx(
            degree_col, inner_probabilities, round(1 / rank_error)
        )
        quintiles = concat(
            array(F.min(degree_col)), approx_quantiles, array(F.max(degree_col))
        )
        zeros = lit([0] * len(QUINTILE_PERCENTS))
        return struct(
            lit(direction).alias("direction"),
            coalesce(quintiles, zeros).alias("quintiles"),
        )

    estimates = degrees.agg(
        array(*map(estimate_quintiles, DIRECTIONS)).alias("rows")
    ).select(inline("rows"))
    return estimates.select("direction", quintile_rows("quintiles", "degree"))
