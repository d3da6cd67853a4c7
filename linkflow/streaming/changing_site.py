"""A published site snapshot combined with the uploads and deletions received since.

The data read for a batch of requests does not grow with the change history:

- The bodies in each batch of changes are written once, as a keyed table. A version's ``place`` points to its body.
- ``current`` holds the latest version of each changed object, hash-partitioned by object name.
- ``superseded`` holds all earlier versions, partitioned by the day of the next change known at write time. It is read
  only for requests that predate their object's latest change, and only from the day of the request onward.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    octet_length,
    unix_micros,
)

from linkflow.operators.changes import snapshot_to_versions
from linkflow.plans.ordered import with_last_non_null
from linkflow.plans.overlap import run_concurrently
from linkflow.plans.scratch import stage, stage_and_measure
from linkflow.plans.sizes import total_bytes
from linkflow.plans.skew import skew_aware_join, prefilter
from linkflow.sources.keyed import KeyedTable, read_places
from linkflow.sources.published import BODY_GROUP_BYTES, PublishedSite
from linkflow.sources.store import Store, partition_by_period

CURRENT, SUPERSEDED = "current", "superseded"

_BODIES_SCHEMA = "object_name string, change_id long, body binary"


class VersionedSite:
    """A site ``snapshot`` plus the change history stored under ``path``."""

    def __init__(self, snapshot: PublishedSite, path: str):
        self._snapshot = snapshot
        self._store = Store(snapshot.spark, path)

    def take_in(self, changes: DataFrame, batch_label: str) -> None:
        """Ingest a batch of possibly late or duplicate changes. Skip it if the last commit has this ``batch_label``."""
        store = self._store
        if store.note.get("label") == batch_label:
            return
        changes, metrics = stage_and_measure(
            changes.distinct(), rows=count("*"), bytes=total_bytes(changes)
        )
        if not metrics["rows"]:
            return
        uploads = changes.select("object_name", "change_id", "body").dropna(
            subset="body"
        )
        folder = f"uploads/{uuid.uuid4().hex}"
        size_args = (metrics["rows"], metrics["bytes"], BODY_GROUP_BYTES)
        body_table = KeyedTable.write(
            uploads, store.path, folder, ["change_id"], *size_args
        )

        enriched = changes.withColumns(
            {"size_bytes": octet_length("body").cast("long"), "place": body_table.place}
        )
        candidates = enriched.drop("body")
        if CURRENT in store:
            candidates = candidates.unionByName(
                store.read(CURRENT, matching=changes.select("object_name"))
            )
        desc_keys = {
            "time_left": -unix_micros("changed_at"),
            "ids_left": bitwise_not("change_id"),
        }
        deduped = candidates.dropDuplicates(["change_id"]).withColumns(desc_keys)
        with_end_time = with_last_non_null(
            deduped, ["object_name"], list(desc_keys), col("changed_at"), "over_at"
        )
        versions = stage(with_end_time.drop(*desc_keys))
        latest = versions.filter("over_at IS NULL").drop("over_at")
        superseded = versions.filter("over_at IS NOT NULL")
        with store.commit(label=batch_label) as txn:
            run_concurrently(
                store.spark,
                lambda: txn.upsert(CURRENT, latest, ["object_name"]),
                lambda: txn.upsert(
                    SUPERSEDED,
                    superseded,
                    ["change_id", "over_at"],
                    layout=partition_by_period("over_at"),
                ),
            )

    def versions_for(self, requests: DataFrame) -> DataFrame:
        """Return a superset of the versions in effect for each ``object_name`` and ``ts`` in ``requests``."""
        earliest = stage(requests.groupBy("object_name").agg(F.min("ts").alias("ts")))
        null_location = lit(None).cast("struct<folder: string, slot: long>")
        versions = snapshot_to_versions(self._snapshot.sizes_near(earliest)).withColumn(
            "place", null_location
        )
        if CURRENT not in self._store:
            return versions
        current = self._store.read(CURRENT, matching=earliest.select("object_name"))
        current = stage(skew_aware_join(current, earliest, "object_name", spread_by=()))
        late = current.filter(col("ts") < col("changed_at"))
        superseded = self._store.read(
            SUPERSEDED, since=late.select(col("ts").alias("over_at"))
        )
        changed = current.drop("ts").unionByName(
            prefilter(superseded, late.select("object_name")).drop("over_at")
        )
        return versions.unionByName(changed.dropDuplicates(["change_id"]))

    def bodies_of(self, served: DataFrame) -> DataFrame:
        """Look up ``object_name``, ``change_id`` and ``body`` by ``place`` for a superset of the versions ``served``."""
        is_upload = col("place").isNotNull()
        uploads = read_places(
            self._store.path, _BODIES_SCHEMA, served.filter(is_upload)
        )
        # Deduplicate, because a change delivered in two batches has its body stored in both.
        uploads = prefilter(
            uploads, served.filter(is_upload).select("change_id")
        ).distinct()
        return uploads.unionByName(
            self._snapshot.bodies_near(served.filter(~is_upload)),
            allowMissingColumns=True,
        )
