"""Simulate a TTL cache in front of the object store to estimate its savings and stale hits.

A fetched response is cached for one TTL, and the first request after expiry fetches it again. Each fetch of an object
therefore determines the next, so the requests for most objects are replayed sequentially after a single shuffle.

For hot keys such as the home page, that would send every request to one task. Instead, each request points to the one
that would trigger the next fetch, and pointer jumping (Wyllie, 1979) finds all the fetches. This takes about log2(n)
passes over a shrinking set of rows, where n is the length of the longest chain of fetches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    last,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    unix_micros,
    when,
)

from linkflow.functions.numbers import coalesce_zero
from linkflow.functions.times import to_utc_date
from linkflow.operators.changes import union_versions, with_version_as_of
from linkflow.operators.requests import AccessPolicy, filter_allowed_requests
from linkflow.plans.ordered import with_last_non_null
from linkflow.plans.scratch import (
    zstd_compression,
    stage,
    stage_and_measure,
    stage_result,
)
from linkflow.plans.skew import HotKeys, skew_aware_join
from linkflow.plans.tasks import bounded_tasks

TTL_SECONDS = (60, 3600, 86_400)

_CACHE_KEY = ["object_name", "lifetime_seconds"]


def cache_savings(
    requests: DataFrame,
    snapshot: DataFrame,
    changes: DataFrame,
    ttl_seconds: Sequence[int] = TTL_SECONDS,
    policy: AccessPolicy = AccessPolicy(),
) -> DataFrame:
    """Return ``fetches``, ``hits``, ``bytes_saved`` and ``stale_hits`` per TTL and UTC ``day``.

    Only requests that reach the store are counted. The cache uses negative caching, has unlimited capacity and is never
    invalidated. A hit is stale if the object's content or existence differs from what was fetched.
    """
    if min(ttl_seconds, default=0) < 1:
        raise ValueError("need at least one lifetime, each of a second or more")

    spark = requests.sparkSession
    ttls = sorted(set(ttl_seconds))

    def simulate() -> DataFrame:
        allowed = stage(
            filter_allowed_requests(requests, policy).select(
                "object_name", "ts", "request_id"
            )
        )
        metadata_cols = {
            "size_bytes": octet_length("body"),
            "digest": unhex(sha2("body", 256)),
        }
        versions = (
            union_versions(snapshot, changes).withColumns(metadata_cols).drop("body")
        )
        hot_keys = HotKeys.find(allowed, ["object_name"])
        if hot_keys is None:
            simulated = _simulate_sequentially(allowed, versions, ttls)
        else:
            is_hot = hot_keys.pieces > 1
            versions = stage(versions)
            simulated = _simulate_sequentially(
                allowed.filter(~is_hot), versions.filter(~is_hot), ttls
            ).unionByName(
                _simulate_by_pointer_jumping(
                    allowed.filter(is_hot), versions.filter(is_hot), ttls
                )
            )

        hits = col("requests") - col("fetched")
        return simulated.groupBy(
            "lifetime_seconds", to_utc_date(timestamp_micros("at")).alias("day")
        ).agg(
            F.sum("fetched").alias("fetches"),
            F.sum(hits).alias("hits"),
            F.sum(hits * coalesce_zero("size_bytes")).alias("bytes_saved"),
            F.sum(when(col("is_stale"), hits).otherwise(0)).alias("stale_hits"),
        )

    with bounded_tasks(requests), zstd_compression(spark):
        return stage_result(spark, simulate)


def _simulate_sequentially(
    requests: DataFrame, versions: DataFrame, ttls: list[int]
) -> DataFrame:
    """Return one row per request and TTL, flagging cache misses as ``fetched`` and stale hits as ``is_stale``."""

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cache_entries = dict.fromkeys(ttls, (None, 0, None))
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in ("object_name", "at", "digest")
            ]
            for ttl in ttls:
                cached_name, expiry, cached_digest = cache_entries[ttl]
                fetched = np.zeros(len(batch), np.int32)
                is_stale = np.zeros(len(batch), bool)
                for i, (name, ts, digest) in enumerate(zip(*columns)):
                    if name != cached_name or ts >= expiry:
                        cached_name, expiry, cached_digest, fetched[i] = (
                            name,
                            ts + ttl * 1_000_000,
                            digest,
                            1,
                        )
                    elif digest != cached_digest:
                        is_stale[i] = True
                cache_entries[ttl] = cached_name, expiry, cached_digest
                output_cols = {
                    "at": batch["at"],
                    "size_bytes": batch["size_bytes"],
                    "fetched": fetched,
                }
                output_cols |= {
                    "is_stale": is_stale,
                    "lifetime_seconds": np.full(len(batch), ttl, np.int32),
                }
                yield pa.record_batch(output_cols)

    version = struct("size_bytes", "digest").alias("version")
    version_events = versions.select(
        "object_name", unix_micros("changed_at").alias("at"), "change_id", version
    )
    request_events = requests.select("object_name", unix_micros("ts").alias("at"))
    timeline = version_events.unionByName(request_events, allowMissingColumns=True)
    window = Window.partitionBy("object_name").orderBy(
        "at", isnull("version"), "change_id"
    )
    last_version = last("version", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    versioned = (
        timeline.withColumn("seen", last_version)
        .filter(isnull("version"))
        .select("object_name", "at", "seen.*")
    )
    schema = (
        "at long, size_bytes int, fetched int, is_stale boolean, lifetime_seconds int"
    )
    return (
        versioned.sortWithinPartitions("object_name", "at")
        .mapInArrow(simulate_partition, schema)
        .withColumn("requests", lit(1))
    )


def _simulate_by_pointer_jumping(
    requests: DataFrame, versions: DataFrame, ttls: list[int]
) -> DataFrame:
    """Simulate the cache for hot keys without shuffling all of an object's requests to one partition.

    Returns the same columns as :func:`_simulate_sequentially`, with one row per object, timestamp and TTL.
    """
    request_counts = stage(_moments(requests, versions))
    with_ttl = request_counts.withColumn(
        "lifetime_seconds", explode(lit(ttls).cast("array<int>"))
    )
    fetches = _compute_fetch_times(with_ttl).withColumn("fetched", lit(1))
    flagged = with_ttl.join(
        fetches.hint("merge"), [*_CACHE_KEY, "at"], "left"
    ).withColumn("fetched", coalesce_zero("fetched"))
    is_fetch = col("fetched") == 1
    digest = col("digest")
    with_cached = with_last_non_null(
        flagged, _CACHE_KEY, ["at"], when(is_fetch, struct(digest)), "cached"
    )
    is_stale = ~is_fetch & ~digest.eqNullSafe(col("cached.digest"))
    return with_cached.select(
        "lifetime_seconds",
        "at",
        "size_bytes",
        "requests",
        "fetched",
        is_stale.alias("is_stale"),
    )


def _moments(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Count ``requests`` per object and timestamp ``at``, adding the object version and the ``previous`` timestamp.

    Requests for an object in the same microsecond get the same response, so they can share a row.
    """
    counts = requests.groupBy("object_name", "ts").agg(
        count("*").alias("requests"), F.min("request_id").alias("id")
    )
    versioned = with_version_as_of(
        counts.withColumnRenamed("id", "request_id"), versions
    )
    flattened = versioned.select(
        "object_name",
        unix_micros("ts").alias("at"),
        "requests",
        "seen.size_bytes",
        "seen.digest",
    )
    return with_last_non_null(flattened, ["object_name"], ["at"], col("at"), "previous")


def _compute_fetch_times(requests: DataFrame) -> DataFrame:
    """Return the fetch times of each cache key. A request after a gap of a full TTL always misses and starts a chain."""
    ts = col("at")
    ttl_micros = col("lifetime_seconds").cast("long") * 1_000_000
    is_chain_start = coalesce(ts - col("previous") >= ttl_micros, lit(True)).alias(
        "is_fetch"
    )
    request_times = requests.select(*_CACHE_KEY, ts, is_chain_start)

    is_expiry = col("is_expiry")
    events = request_times.withColumn("is_expiry", explode(lit([False, True])))
    with_sort_key = events.withColumn(
        "backwards", -when(is_expiry, ts + ttl_micros).otherwise(ts)
    )
    request_event = when(~is_expiry, struct(ts, "is_fetch"))
    linked = with_last_non_null(
        with_sort_key, _CACHE_KEY, ["backwards", "is_expiry"], request_event, "to"
    )
    pointers = linked.filter(is_expiry & ~col("to.is_fetch")).select(
        *request_times.columns, col("to.at").alias("onto")
    )

    fetch_dfs = [request_times.filter("is_fetch").select(*_CACHE_KEY, ts)]
    while True:
        pointers, remaining = stage_and_measure(pointers, fetches=count_if("is_fetch"))
        if not remaining["fetches"]:
            return reduce(DataFrame.union, fetch_dfs)
        fetch_dfs.append(pointers.filter("is_fetch").select(*_CACHE_KEY, "onto"))
        pointers = _double_pointers(pointers)


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, replacing each pointer with its target's pointer.

    Requests that are neither known fetches nor pointer targets cannot be fetches, so they are pruned.
    """
    targets = pointers.groupBy(*_CACHE_KEY, col("onto").alias("at")).agg(
        F.max("is_fetch").alias("follows_fetch")
    )
    is_fetch = col("is_fetch") | col("follows_fetch")
    candidates = pointers.join(
        targets.hint("merge"), [*_CACHE_KEY, "at"], "left"
    ).filter(is_fetch.isNotNull())
    next_hops = pointers.select(
        *_CACHE_KEY, col("at").alias("onto"), col("onto").alias("beyond")
    )
    joined = skew_aware_join(
        candidates,
        next_hops,
        [*_CACHE_KEY, "onto"],
        spread_by=["at"],
        keys_like=pointers,
    )
    return joined.select(
        *_CACHE_KEY, "at", is_fetch.alias("is_fetch"), col("beyond").alias("onto")
    )
