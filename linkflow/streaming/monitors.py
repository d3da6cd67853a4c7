"""Aggregate tables maintained incrementally from a request stream. Late requests are always counted.

The stored table serves as the streaming state. Each micro-batch is aggregated by the batch operators, which handle
hot keys, and then merged with only the affected stored rows. A batch reads only the site catalog entries that it
requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linkflow.operators.requests import (
    AccessPolicy,
    filter_allowed_requests,
    classify_requests,
    object_sizes,
    resolve_client_ips,
)
from linkflow.operators.sessions import SESSION_GAP, merge_spans, build_request_spans
from linkflow.operators.traffic import aggregate_object_hits, outcome_windows
from linkflow.plans.scratch import stage
from linkflow.sources.published import PublishedSite
from linkflow.sources.store import Transaction, Store, partition_by_period
from linkflow.streaming.job import StreamJob

WINDOWS_TABLE = "outcome_windows"
COUNTERS_TABLE = "object_counters"
SESSIONS_TABLE = "sessions"

Site = PublishedSite | DataFrame


def count_outcomes(
    job: StreamJob,
    requests: DataFrame,
    objects: Site,
    path: str,
    policy: AccessPolicy = AccessPolicy(),
) -> None:
    """Maintain request and byte totals per outcome and one-hour sliding window in ``outcome_windows``."""
    site = _build_site_catalog(objects)

    def upsert_windows(batch: DataFrame, store: Store, txn: Transaction) -> None:
        windows = outcome_windows(_classify_batch(batch, site, policy))
        key = ["window_start", "event_type"]
        totals = _merge_aggregates(
            store, WINDOWS_TABLE, windows, key, requests=F.sum, bytes_served=F.sum
        )
        txn.upsert(
            WINDOWS_TABLE, totals, key, layout=partition_by_period("window_start")
        )

    job.maintain(WINDOWS_TABLE, requests, path, upsert_windows)


def count_object_hits(
    job: StreamJob,
    requests: DataFrame,
    objects: Site,
    path: str,
    policy: AccessPolicy = AccessPolicy(),
) -> None:
    """Maintain hits, bytes and first and last hit times in ``object_counters``, including objects with no hits."""
    site = _build_site_catalog(objects)
    counter_store = Store(job.spark, path)
    if COUNTERS_TABLE not in counter_store:
        zero = lit(0).cast("long")
        null_ts = lit(None).cast("timestamp")
        defaults = {
            "hits": zero,
            "bytes_served": zero,
            "first_ts": null_ts,
            "last_ts": null_ts,
        }
        with counter_store.commit() as init_txn:
            init_txn.upsert(
                COUNTERS_TABLE,
                site.sizes().select("object_name").withColumns(defaults),
                ["object_name"],
            )

    def upsert_counters(batch: DataFrame, store: Store, txn: Transaction) -> None:
        hits = aggregate_object_hits(_classify_batch(batch, site, policy))
        agg_funcs = {
            "hits": F.sum,
            "bytes_served": F.sum,
            "first_ts": F.min,
            "last_ts": F.max,
        }
        txn.upsert(
            COUNTERS_TABLE,
            _merge_aggregates(
                store, COUNTERS_TABLE, hits, ["object_name"], **agg_funcs
            ),
            ["object_name"],
        )

    job.maintain(COUNTERS_TABLE, requests, path, upsert_counters)


def track_sessions(
    job: StreamJob, requests: DataFrame, path: str, gap: timedelta = SESSION_GAP
) -> None:
    """Maintain each client's sessions in the ``sessions`` table. A late request may extend one or merge two."""
    key = ["client_ip", "ended_at"]

    def upsert_sessions(batch: DataFrame, store: Store, txn: Transaction) -> None:
        spans = build_request_spans(resolve_client_ips(batch), gap)
        candidates = None
        if SESSIONS_TABLE in store:
            spans = stage(spans)
            # Sessions that ended before a client's cutoff (``reach``) cannot be extended, so prune earlier partitions.
            cutoffs = spans.groupBy("client_ip").agg(
                (F.min("started_at") - gap).alias("reach")
            )
            recent = store.read(
                SESSIONS_TABLE, since=cutoffs.select(col("reach").alias("ended_at"))
            )
            candidates = stage(
                recent.join(cutoffs, "client_ip")
                .filter(col("ended_at") >= col("reach"))
                .drop("reach")
            )
            spans = spans.unionByName(candidates)
        txn.upsert(
            SESSIONS_TABLE,
            merge_spans(spans, gap),
            key,
            remove=candidates,
            layout=partition_by_period("ended_at"),
        )

    job.maintain(SESSIONS_TABLE, requests, path, upsert_sessions)


def _build_site_catalog(objects: Site) -> PublishedSite:
    return PublishedSite.of(
        object_sizes(objects) if isinstance(objects, DataFrame) else objects
    )


def _classify_batch(
    batch: DataFrame, site: PublishedSite, policy: AccessPolicy
) -> DataFrame:
    return classify_requests(
        batch, site.sizes_near(filter_allowed_requests(batch, policy)), policy
    )


def _merge_aggregates(
    store: Store,
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Merge a batch's ``rows`` with the stored rows on ``key``, using each column's function in ``agg_funcs``."""
    if name not in store:
        return rows
    rows = stage(rows)
    combined = store.read(name, matching=rows.select(*key)).unionByName(rows)
    return combined.groupBy(*key).agg(
        *(agg_func(column).alias(column) for column, agg_func in agg_funcs.items())
    )
