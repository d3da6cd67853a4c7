"""Sessionization of client requests, and file-to-file transitions within sessions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros

from linkflow.functions.html import build_page_name, parse_page_id
from linkflow.functions.times import to_microseconds, period_index
from linkflow.operators.requests import OK, bytes_served, client_ip_or_null
from linkflow.plans.ordered import with_last_non_null
from linkflow.plans.scratch import reusable, stage
from linkflow.plans.skew import skew_aware_join
from linkflow.plans.tasks import bounded_tasks

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

Aggregations = Mapping[str, Callable[[str], Column]]
SPAN_AGGREGATIONS: Aggregations = {
    "started_at": F.min,
    "ended_at": F.max,
    "requests": F.sum,
}


def client_sessions(classified: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its times, ``requests`` and ``served`` counts, bytes, and entry and exit file."""
    request = struct("ts", "request_id", "file")
    detail_cols = {
        "served": OK.applies.cast("long"),
        "bytes_served": bytes_served(),
        "entry": request,
        "exit": request,
    }
    aggs = {
        **SPAN_AGGREGATIONS,
        "served": F.sum,
        "bytes_served": F.sum,
        "entry": F.min,
        "exit": F.max,
    }
    sessions = merge_spans(
        build_request_spans(classified.withColumns(detail_cols), gap, aggs), gap, aggs
    )
    file_cols = {"entry_file": col("entry.file"), "exit_file": col("exit.file")}
    # Finding the entry and exit sorts all requests in a task, so task size must not grow with the input.
    with bounded_tasks(classified):
        return reusable(sessions.withColumns(file_cols).drop("entry", "exit"))


def build_request_spans(
    requests: DataFrame,
    gap: timedelta = SESSION_GAP,
    aggs: Aggregations = SPAN_AGGREGATIONS,
) -> DataFrame:
    """Aggregate each client's requests into one span per period of length ``gap``; a span never crosses sessions.

    This is a plain aggregate, so even a crawler's requests are combined before the shuffle.
    """
    span_cols = {"started_at": col("ts"), "ended_at": col("ts"), "requests": lit(1)}
    spans = requests.filter(client_ip_or_null().isNotNull()).withColumns(span_cols)
    return _aggregate_spans(spans, period_index("ts", gap), aggs)


def merge_spans(
    spans: DataFrame,
    gap: timedelta = SESSION_GAP,
    aggs: Aggregations = SPAN_AGGREGATIONS,
) -> DataFrame:
    """Merge each client's spans that overlap or are at most ``gap`` apart.

    A client has at most a few dozen spans per day regardless of its traffic, so window partitions stay small.
    """
    client_window = Window.partitionBy("client_ip").orderBy("started_at", "ended_at")
    previous_end = F.max(unix_micros("ended_at")).over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_pause", unix_micros("started_at") - previous_end > to_microseconds(gap)
    )
    return _aggregate_spans(flagged, count_if("after_pause").over(client_window), aggs)


def extract_file_transitions(
    classified: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return ``from_file``, ``to_file`` and ``ts`` when a client is served two different files in a row within ``gap``."""
    served = classified.filter(OK.applies & client_ip_or_null().isNotNull()).select(
        "client_ip", "ts", "request_id", "file"
    )
    lagged = with_last_non_null(
        served, ["client_ip"], ["ts", "request_id"], struct("ts", "file"), "previous"
    )
    is_transition = (col("file") != col("previous.file")) & (
        unix_micros("ts") - unix_micros("previous.ts") <= to_microseconds(gap)
    )
    return lagged.filter(is_transition).select(
        col("previous.file").alias("from_file"), col("file").alias("to_file"), "ts"
    )


def count_file_links(links: DataFrame) -> DataFrame:
    """Count the ``links`` per ``from_file`` and ``to_file``, keeping only targets with a valid page name."""
    link_counts = links.groupBy("src", "dst").agg(count("*").alias("links"))
    file_links = link_counts.select(
        build_page_name(col("src")).alias("from_file"),
        build_page_name(col("dst")).alias("to_file"),
        "links",
    )
    return file_links.filter(parse_page_id("to_file").isNotNull())


def page_transitions(transitions: DataFrame, links: DataFrame) -> DataFrame:
    """Return each file pair's ``moves``, their ``share`` of the source file's total, and whether the pair is ``linked``."""
    pair_counts = stage(
        transitions.groupBy("from_file", "to_file").agg(count("*").alias("moves"))
    )
    outgoing_totals = pair_counts.groupBy("from_file").agg(
        F.sum("moves").alias("leaving")
    )
    with_links = pair_counts.join(
        count_file_links(links), ["from_file", "to_file"], "left"
    )
    return skew_aware_join(
        with_links,
        outgoing_totals,
        "from_file",
        spread_by=["to_file"],
        keys_like=pair_counts,
    ).select(
        "from_file",
        "to_file",
        "moves",
        (col("moves") / col("leaving")).alias("share"),
        col("links").isNotNull().alias("linked"),
    )


def _aggregate_spans(
    spans: DataFrame, group_key: Column, aggs: Aggregations
) -> DataFrame:
    grouped = spans.withColumn("_group", group_key).groupBy("client_ip", "_group")
    return grouped.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    ).drop("_group")
