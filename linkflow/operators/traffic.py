"""Traffic metrics: hits per page and object, missing files, and sketch-based estimates for large request volumes."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    date_diff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    when,
)

from linkflow.functions.html import build_page_name, parse_page_id
from linkflow.functions.numbers import draw, coalesce_zero, safe_divide
from linkflow.functions.times import to_microseconds, period_start, to_utc_date
from linkflow.operators.rank import Ranking
from linkflow.operators.requests import NOT_FOUND, OK, bytes_served, client_ip_or_null
from linkflow.plans.scratch import stage_and_measure
from linkflow.plans.sizes import get_shuffle_partitions


def extract_page_hits(classified: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``client`` (null if unknown) of each successful page request."""
    served = classified.filter(OK.applies).select(
        parse_page_id("file").alias("page_id"), client_ip_or_null().alias("client")
    )
    return served.filter(col("page_id").isNotNull())


def rank_vs_traffic(ranking: Ranking, classified: DataFrame) -> DataFrame:
    """Return each page's ``score``, ``hits`` and ``clients``, and the ratio of its hit share to its rank share."""
    per_page = extract_page_hits(classified).groupBy("page_id")
    page_traffic, totals = stage_and_measure(
        per_page.agg(
            count("*").alias("hits"), count_distinct("client").alias("clients")
        ),
        hits=coalesce_zero(F.sum("hits")),
    )
    traffic_ratio = safe_divide(
        col("hits") * ranking.rank_sum, col("score") * totals["hits"]
    )
    joined = ranking.scores.join(page_traffic, "page_id", "left").fillna(
        0, ["hits", "clients"]
    )
    return joined.select(
        "page_id", "score", "hits", "clients", traffic_ratio.alias("traffic_ratio")
    )


def missing_files(classified: DataFrame, links: DataFrame) -> DataFrame:
    """Return each missing file's request and client counts, first and last request time, and number of ``linking_pages``."""
    not_found = (
        classified.filter(NOT_FOUND.applies)
        .groupBy("file")
        .agg(
            count("*").alias("requests"),
            count_distinct(client_ip_or_null()).alias("clients"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    in_degrees = links.groupBy("dst").agg(count_distinct("src").alias("linking_pages"))
    file_in_degrees = in_degrees.select(
        build_page_name(col("dst")).alias("file"), "linking_pages"
    )
    return not_found.join(file_in_degrees, "file", "left").fillna(0, ["linking_pages"])


def aggregate_object_hits(classified: DataFrame) -> DataFrame:
    """Return ``hits``, ``bytes_served`` and the first and last request time for each served object."""
    return (
        classified.filter(OK.applies)
        .groupBy("object_name")
        .agg(
            count("*").alias("hits"),
            F.sum("size_bytes").alias("bytes_served"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def outcome_windows(
    classified: DataFrame,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Aggregate ``requests`` and ``bytes_served`` per outcome and sliding window.

    Requests are pre-aggregated per slide interval, so only the partial sums are replicated into overlapping windows.
    """
    if length % slide:
        raise ValueError("the window length must be a whole number of slides")
    slide_totals = classified.groupBy(
        period_start("ts", slide).alias("ts"), "event_type"
    ).agg(count("*").alias("requests"), F.sum(bytes_served()).alias("bytes_served"))
    window = F.window(
        "ts",
        f"{to_microseconds(length)} microseconds",
        f"{to_microseconds(slide)} microseconds",
    )
    return (
        slide_totals.groupBy(window, "event_type")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("bytes_served").alias("bytes_served"),
        )
        .select(
            col("window.start").alias("window_start"),
            "event_type",
            "requests",
            "bytes_served",
        )
    )


def approx_distinct_clients(resolved: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact ``requests`` per UTC day, with estimated distinct clients for the day and the trailing seven days.

    One HyperLogLog sketch is built per day and merged into seven rolling windows, so the requests are read once. The
    standard error is about ``1.04 / sqrt(2 ** precision)``, which is under 1% by default.
    """
    daily_sketches = resolved.groupBy(to_utc_date("ts").alias("day")).agg(
        count("*").alias("requests"),
        hll_sketch_agg(client_ip_or_null(), precision).alias("sketch"),
    )
    is_same_day = col("later") == 0
    return (
        daily_sketches.withColumn("later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "later").alias("day"))
        .agg(
            F.max(when(is_same_day, col("requests"))).alias("requests"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "clients_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clients_week"),
        )
        .filter(col("requests").isNotNull())
    )


def approx_frequent_files(
    resolved: DataFrame, min_share: float = 0.002, max_error: float = 0.0004
) -> DataFrame:
    """Return files with at least ``min_share`` of the ``total`` requests that name a file, with estimated ``requests``.

    Estimates are off by at most ``max_error`` of the total, so files down to ``min_share - 2 * max_error``
    may appear too. Frequent-item sketches keep the shuffle small even when scanners request many unique names.
    File names are hashed into shards, each with its own sketch, so that no single task merges them all.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and below min_share")
    # A sketch's count error is less than 3 / max_items_tracked of the requests it processed.
    max_items_tracked = math.ceil(3 / max_error)
    top_k = min(
        max_items_tracked,
        math.ceil(1 / (min_share - max_error)) + math.ceil(1 / max_error),
    )
    num_shards = math.isqrt(get_shuffle_partitions(resolved.sparkSession))
    frequent_items = call_function(
        "approx_top_k", col("file"), lit(top_k), lit(max_items_tracked)
    )
    sketches, totals = stage_and_measure(
        resolved.filter(col("file") != "")
        .groupBy(draw(num_shards, "file").alias("shard"))
        .agg(count("*").alias("requests"), frequent_items.alias("frequent")),
        requests=coalesce_zero(F.sum("requests")),
    )
    return (
        sketches.select(inline("frequent").alias("file", "requests"))
        .withColumn("total", lit(totals["requests"]).cast("long"))
        .filter(col("requests") >= (min_share - max_error) * col("total"))
    )


def client_retention(classified: DataFrame) -> DataFrame:
    """Compute daily cohort retention, grouping clients by the UTC day on which they were first served.

    Returns ``cohort_day``, ``days_since`` that day, ``cohort_size``, ``active_clients`` and their share as
    ``retention``. Days on which a cohort has no active clients are omitted.
    """
    # Window partitions stay small: the first has at most one row per client and day, the second per cohort and day.
    visits = classified.filter(OK.applies).select(
        client_ip_or_null().alias("client"), to_utc_date("ts").alias("day")
    )
    client_days = (
        visits.dropna()
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("client")))
    )
    active_counts = client_days.groupBy(
        "cohort_day", date_diff("day", "cohort_day").alias("days_since")
    ).count()
    cohort_size = F.max("count").over(Window.partitionBy("cohort_day"))
    return active_counts.select(
        "cohort_day",
        "days_since",
        cohort_size.alias("cohort_size"),
        col("count").alias("active_clients"),
        (col("count") / cohort_size).alias("retention"),
    )
