"""Incrementally maintain a stored link graph as pages are uploaded and deleted.

The store has three tables, each partitioned by the page ID used as its lookup key:

- ``page_links``: each page's version and link ``targets``. A deleted page remains as a tombstone with null targets,
  so that a late upload cannot restore it.
- ``mentions``: a reverse index from each target, whether or not it is an existing page, to the pages that link to it.
- ``edges``: the links between live pages.

A batch reads and writes only the partitions that hold its pages, their targets, and the pages that link to a created
or deleted page. Only the HTML of the uploads is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    posexplode,
)

from linkflow.functions.html import DEFAULT_PREFIX, extract_link_targets, parse_page_id
from linkflow.operators.changes import snapshot_to_versions, get_latest_changes
from linkflow.operators.links import renumber_links
from linkflow.plans.overlap import run_concurrently
from linkflow.plans.scratch import scratch_scope, stage
from linkflow.plans.skew import skew_aware_join
from linkflow.sources.store import Transaction, Store, partition_by_hash
from linkflow.streaming.job import StreamJob

PAGES = "page_links"
MENTIONS = "mentions"
EDGES = "edges"


def maintain_link_graph(
    job: StreamJob,
    objects: DataFrame,
    changes: DataFrame,
    path: str,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Bootstrap the graph from the ``objects`` snapshot if it is not yet stored, then apply the ``changes`` stream."""
    spark, store = job.spark, Store(job.spark, path)
    if PAGES not in store:
        with scratch_scope(spark), store.commit() as txn:
            pages = stage(_parse_page_versions(snapshot_to_versions(objects), prefix))
            txn.upsert(PAGES, pages, ["page_id"])
            txn.upsert(
                MENTIONS,
                _build_reverse_index(pages),
                ["dst", "src"],
                layout=partition_by_hash("dst"),
            )
            txn.upsert(
                EDGES,
                _build_edges(pages, _get_live_page_ids(pages)),
                ["src", "pos"],
                layout=partition_by_hash("src"),
            )
    job.maintain(PAGES, _parse_page_versions(changes, prefix), path, _apply_changes)


def read_link_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read the current edges as ``src``, ``pos`` and ``dst``."""
    return Store(spark, path).read(EDGES)


def _apply_changes(batch: DataFrame, store: Store, change: Transaction) -> None:
    batch, targets = stage(batch), col("targets")
    stored = store.read(PAGES, matching=batch.select("page_id"))
    updates = stage(get_latest_changes(stored, batch, "page_id", before=targets))
    changed = updates.drop("before")

    def read_unchanged(page_ids: DataFrame) -> DataFrame:
        return store.read(
            PAGES,
            matching=stage(
                page_ids.toDF("page_id").distinct().join(changed, "page_id", "anti")
            ),
        )

    created_or_deleted = updates.filter(
        targets.isNull() != col("before").isNull()
    ).select(col("page_id").alias("dst"))
    affected = stage(
        changed.unionByName(
            read_unchanged(
                store.read(MENTIONS, matching=created_or_deleted).select("src")
            )
        )
    )
    edges = _build_edges(
        affected,
        _get_live_page_ids(
            changed.unionByName(read_unchanged(_explode_links(affected).select("dst")))
        ),
    )
    old_edges = store.read(EDGES, matching=affected.select(col("page_id").alias("src")))
    old_mentions = _build_reverse_index(updates.withColumn("targets", col("before")))
    run_concurrently(
        store.spark,
        lambda: change.upsert(PAGES, changed, ["page_id"]),
        lambda: change.upsert(
            MENTIONS, _build_reverse_index(changed), ["dst", "src"], remove=old_mentions
        ),
        lambda: change.upsert(EDGES, edges, ["src", "pos"], remove=old_edges),
    )


def _parse_page_versions(versions: DataFrame, prefix: str) -> DataFrame:
    targets = extract_link_targets(col("body").cast("string")).alias("targets")
    pages = versions.select(
        parse_page_id("object_name", prefix).alias("page_id"),
        "changed_at",
        "change_id",
        targets,
    )
    return pages.filter(col("page_id").isNotNull())


def _get_live_page_ids(pages: DataFrame) -> DataFrame:
    return stage(
        pages.filter(col("targets").isNotNull()).select(col("page_id").alias("dst"))
    )


def _explode_links(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").alias("src"), posexplode("targets").alias("pos", "dst")
    )


def _build_reverse_index(pages: DataFrame) -> DataFrame:
    targets = array_compact(array_distinct("targets"))
    return pages.select(explode(targets).alias("dst"), col("page_id").alias("src"))


def _build_edges(pages: DataFrame, live_ids: DataFrame) -> DataFrame:
    return renumber_links(
        skew_aware_join(
            _explode_links(pages), live_ids, "dst", "semi", spread_by=["src", "pos"]
        )
    )
