"""Change data capture (CDC) for the object store: merges, version history and as-of joins.

Each object version comes from the snapshot or from a change, which is an upload or, if its body is null, a delete.
Versions are ordered by ``changed_at`` and then ``change_id``; snapshot rows have null for both and sort first.
Results are therefore unaffected by out-of-order or duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    sha2,
    struct,
    unix_micros,
    when,
)

from linkflow.operators.requests import (
    NOT_FOUND,
    OK,
    AccessPolicy,
    build_responses,
    object_sizes,
    screen_requests,
    with_outcome,
)
from linkflow.plans.ordered import (
    with_last_non_null,
    with_running_total,
    top_k_per_group,
)
from linkflow.plans.scratch import reusable, stage

_VERSION_KEY = ["object_name", "origin"]


def snapshot_to_versions(snapshot: DataFrame) -> DataFrame:
    """Add null ``changed_at`` and ``change_id`` columns so that snapshot rows sort before every change."""
    return snapshot.withColumns(
        {"changed_at": lit(None).cast("timestamp"), "change_id": lit(None).cast("long")}
    )


def union_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Union a snapshot and its changes into a single table of versions."""
    return changes.unionByName(snapshot_to_versions(snapshot))


def get_latest_changes(
    current: DataFrame, changes: DataFrame, key: str, **previous_cols: Column
) -> DataFrame:
    """Return the latest change for each ``key``, if it is newer than the version in ``current``.

    Each expression in ``previous_cols`` is evaluated on the row being replaced, and is null if there is none.
    """
    version = struct("changed_at", "change_id")
    latest = top_k_per_group(
        changes, [key], [desc("changed_at"), desc("change_id")], 1
    ).drop("place")
    existing = current.select(
        key,
        version.alias("_held"),
        *(expr.alias(name) for name, expr in previous_cols.items()),
    )
    return (
        latest.join(existing, key, "left")
        .filter(col("_held").isNull() | (version > col("_held")))
        .drop("_held")
    )


def merge_object_changes(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into a snapshot or the result of an earlier merge.

    ``state`` records whether an object was ``kept``, ``replaced`` or ``added`` since the snapshot. A deleted
    object remains as a tombstone with a null body, so that a late-arriving older upload cannot restore it.
    Use :func:`filter_live_objects` to drop tombstones.
    """
    if "state" not in objects.columns:
        objects = snapshot_to_versions(objects).withColumn("state", lit("kept"))
    upserts = reusable(
        get_latest_changes(
            objects, changes, "object_name", in_snapshot=col("state") != "added"
        )
    )
    state = when(col("in_snapshot"), "replaced").otherwise("added")
    unchanged = objects.join(upserts.select("object_name"), "object_name", "anti")
    return unchanged.unionByName(upserts.withColumn("state", state).drop("in_snapshot"))


def filter_live_objects(merged: DataFrame) -> DataFrame:
    """Drop tombstones (deleted objects) from a merged table."""
    return merged.filter(col("body").isNotNull())


def object_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which an object's ``body`` was unchanged.

    ``version`` numbers the intervals of each object. ``valid_from`` and ``change_id`` identify the change that opened
    the interval, and are null for snapshot content. ``valid_to`` (exclusive) and ``ended_by`` ("replaced" or "deleted")
    are null while it is open. Only the last change at each timestamp is used, and no-op changes are ignored.
    """
    versions = _with_origin(union_versions(snapshot, changes))
    key_cols = ["object_name"]
    digest = col("digest")
    last_change = F.max(struct("change_id", sha2("body", 256).alias("digest"))).alias(
        "last"
    )
    deduplicated = stage(
        versions.groupBy(*key_cols, "changed_at")
        .agg(last_change)
        .select(*key_cols, "changed_at", "last.*")
    )
    with_previous = with_last_non_null(
        deduplicated, key_cols, ["changed_at"], struct(digest), "before"
    )
    content_changes = with_previous.filter(
        ~digest.eqNullSafe(col("before.digest"))
    ).drop("before")

    numbered = with_running_total(
        content_changes,
        key_cols,
        ["changed_at"],
        digest.isNotNull().cast("int"),
        "earlier",
    )
    with_sort_key = numbered.withColumn(
        "backwards", coalesce(-unix_micros("changed_at"), lit(2**63 - 1))
    )
    ended_by = when(digest.isNull(), "deleted").otherwise("replaced")
    interval_end = struct(
        col("changed_at").alias("valid_to"), ended_by.alias("ended_by")
    )
    intervals = with_last_non_null(
        with_sort_key, key_cols, ["backwards"], interval_end, "next"
    ).filter(digest.isNotNull())
    history = intervals.select(
        *key_cols,
        (col("earlier") + 1).cast("int").alias("version"),
        col("changed_at").alias("valid_from"),
        "change_id",
        "next.*",
    )
    bodies = versions.select(*_VERSION_KEY, "body").dropna(subset="body").distinct()
    return _with_origin(history).join(bodies.hint("merge"), _VERSION_KEY).drop("origin")


def classify_as_of(
    requests: DataFrame,
    objects: DataFrame,
    changes: DataFrame,
    policy: AccessPolicy = AccessPolicy(),
) -> DataFrame:
    """Classify each request against the object version as of its timestamp, and include that version's ``change_id``."""
    screened = screen_requests(requests, policy).select(
        "request_id", "ts", "object_name", "unsupported", "listed"
    )
    change_sizes = changes.withColumn(
        "size_bytes", octet_length("body").cast("long")
    ).drop("body")
    classified = classify_by_version(
        screened, union_versions(object_sizes(objects), change_sizes)
    )
    return classified.select("request_id", "event_type", "size_bytes", "change_id")


def classify_by_version(screened: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the outcome, ``size_bytes`` and ``change_id`` to screened requests, based on their as-of version ``seen``."""
    versioned = with_version_as_of(screened, versions)
    return with_outcome(
        versioned.withColumn("found", col("seen.size_bytes").isNotNull())
    ).select(
        *versioned.columns,
        "event_type",
        "status",
        when(OK.applies, col("seen.size_bytes")).alias("size_bytes"),
        when(OK.applies | NOT_FOUND.applies, col("seen.change_id")).alias("change_id"),
    )


def with_version_as_of(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """As-of join each request to the latest version of its object at or before ``ts``, added as the struct ``seen``.

    Requests and versions are unioned into one timeline per object and forward-filled. A regular join would pair every
    request for a hot key, such as the home page, with every change to it.
    """
    version_events = versions.select(
        "object_name",
        col("changed_at").alias("ts"),
        lit(False).alias("is_request"),
        col("change_id").alias("id"),
        struct(*versions.drop("object_name", "changed_at").columns).alias("version"),
    )
    request_events = requests.withColumns(
        {"is_request": lit(True), "id": col("request_id")}
    )
    timeline = version_events.unionByName(request_events, allowMissingColumns=True)
    filled = with_last_non_null(
        timeline, ["object_name"], ["ts", "is_request", "id"], col("version"), "seen"
    )
    return filled.filter("is_request").select(*requests.columns, "seen")


def build_responses_as_of(classified: DataFrame, bodies: DataFrame) -> DataFrame:
    """Build responses for materialized requests. ``bodies`` must have one row per ``object_name`` and ``change_id``."""
    return build_responses(
        _with_origin(classified),
        _with_origin(bodies),
        on=_VERSION_KEY,
        keep=["change_id"],
    )


def _with_origin(df: DataFrame) -> DataFrame:
    """Add ``origin``, which wraps ``change_id`` in a struct to make a null-safe join key."""
    return df.withColumn("origin", struct("change_id"))
