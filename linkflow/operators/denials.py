"""Reports on denied requests: denial counts, denylist bypasses, and reconciliation of logs with published events."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    sequence,
    struct,
    to_json,
    try_element_at,
    unix_micros,
    when,
)

from linkflow.functions.numbers import floor_div
from linkflow.functions.times import to_microseconds, parse_iso_timestamp, to_utc_date
from linkflow.operators.access_log import extract_access_records_with_duplicates
from linkflow.operators.audit import decode_valid_events
from linkflow.operators.requests import (
    FORBIDDEN_COUNTRY,
    OK,
    AccessPolicy,
    client_ip_or_null,
    screen_requests,
)
from linkflow.plans.ordered import with_last_non_null, with_running_total
from linkflow.plans.scratch import stage
from linkflow.plans.skew import skew_aware_join

# The server publishes an event before it logs the denial, and waits up to this long for the publish to complete.
PUBLISH_TIMEOUT = timedelta(seconds=5)
MATCHED_FIELDS = ("country", "file", "remote_addr")


def denials_by_country(
    requests: DataFrame, policy: AccessPolicy = AccessPolicy()
) -> DataFrame:
    """Report ``denials``, ``clients``, newly denied clients and the most denied file per UTC day and country."""
    denied = stage(
        screen_requests(requests, policy)
        .filter("denied")
        .groupBy(
            to_utc_date("ts").alias("day"),
            "country",
            client_ip_or_null().alias("client"),
            "file",
        )
        .count()
    )
    per_file = denied.groupBy("day", "country", "file").agg(
        F.sum("count").alias("count")
    )
    totals = per_file.groupBy("day", "country").agg(
        F.sum("count").alias("denials"),
        F.min(struct(-col("count"), "file"))["file"].alias("top_file"),
    )
    # Deduplicate first, so each client's window partition has at most one row per day and denylisted country.
    client_days = denied.select("client", "day", "country").dropna().distinct()
    client_counts = (
        client_days.withColumn(
            "is_new", col("day") == F.min("day").over(Window.partitionBy("client"))
        )
        .groupBy("day", "country")
        .agg(count("*").alias("clients"), count_if("is_new").alias("new_clients"))
    )
    report = totals.join(client_counts, ["day", "country"], "left").fillna(
        0, ["clients", "new_clients"]
    )
    return report.select(
        "day", "country", "denials", "clients", "new_clients", "top_file"
    )


def denylist_near_misses(
    requests: DataFrame, policy: AccessPolicy = AccessPolicy()
) -> DataFrame:
    """Find countries that passed the denylist but match a ``listed_name`` when case and non-letters are ignored."""
    by_normalized_name = {
        re.sub("[^A-Za-z]", "", name).lower(): name for name in policy.denylist
    }
    listed_names = map_from_arrays(
        lit(list(by_normalized_name)).cast("array<string>"),
        lit(list(by_normalized_name.values())).cast("array<string>"),
    )
    allowed = screen_requests(requests, policy).filter(
        ~col("unsupported") & ~col("listed")
    )
    listed_name = try_element_at(
        listed_names, lower(regexp_replace("country", "[^A-Za-z]", ""))
    )
    return (
        allowed.withColumn("listed_name", listed_name)
        .filter(col("listed_name").isNotNull())
        .groupBy("country", "listed_name")
        .agg(
            count("*").alias("requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def denial_then_success(
    classified: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return the requests served to a client at most ``within`` after its latest denial, each with that denial."""
    served_or_denied = classified.filter(
        client_ip_or_null().isNotNull() & (OK.applies | FORBIDDEN_COUNTRY.applies)
    )
    client_requests = served_or_denied.select(
        "client_ip", "ts", "request_id", "country", "file", "denied"
    )
    denial = when(col("denied"), struct("ts", "request_id", "country", "file"))
    gap_us = unix_micros("ts") - unix_micros("denial.ts")
    return (
        with_last_non_null(
            client_requests, ["client_ip"], ["ts", "request_id"], denial, "denial"
        )
        .filter(~col("denied") & (gap_us <= to_microseconds(within)))
        .select(
            "request_id",
            "client_ip",
            col("denial.request_id").alias("denied_request_id"),
            col("denial.country").alias("denied_country"),
            col("country").alias("served_country"),
            gap_us.alias("gap_us"),
            (col("file") == col("denial.file")).alias("same_file"),
        )
    )


def collect_denial_records(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the logged denials (``side`` "log") and published events (``side`` "topic"), keeping duplicates.

    Each record has an ``id``, ``country``, timestamp ``at`` (null if unparseable) and ``request``, a null-safe
    join key serialized from the matched fields. Accepts two batch or two streaming DataFrames.
    """
    request_key = to_json(array(*MATCHED_FIELDS))
    denials = extract_access_records_with_duplicates(
        lines, "ts", *MATCHED_FIELDS, event_type=FORBIDDEN_COUNTRY.event_type
    )
    logged = denials.select(lit("log"), "entry_id", "country", request_key, "ts")
    events = decode_valid_events(messages)
    published = events.select(
        lit("topic"),
        "message_id",
        "country",
        request_key,
        parse_iso_timestamp(col("event_ts")),
    )
    return logged.union(published).toDF("side", "id", "country", "request", "at")


def match_denial_records(
    log_records: DataFrame,
    topic_records: DataFrame,
    timeout: timedelta = PUBLISH_TIMEOUT,
) -> DataFrame:
    """Join denials in ``log_records`` to the same request's events in ``topic_records`` up to ``timeout`` earlier.

    Both inputs are deduplicated denial records. A time bucket is added to the join key, so a high-volume client's
    denials are compared only with events from the same few seconds, and hot keys within a bucket are salted.
    """
    timeout_us = to_microseconds(timeout)

    def time_bucket(offset_us: int) -> Column:
        return floor_div(unix_micros("at") + offset_us, 2 * timeout_us + 1)

    logged = log_records.filter(col("side") == "log").select(
        col("id").alias("entry_id"),
        "country",
        "request",
        col("at").alias("logged_at"),
        time_bucket(0).alias("slot"),
    )
    published = topic_records.filter(col("side") == "topic").select(
        col("id").alias("message_id"),
        "request",
        "at",
        explode(sequence(time_bucket(0), time_bucket(timeout_us))).alias("slot"),
    )
    wait_us = unix_micros("logged_at") - unix_micros("at")
    pairs = skew_aware_join(
        logged, published, ["request", "slot"], spread_by=["entry_id"]
    )
    return pairs.filter(wait_us.between(0, timeout_us)).select(
        "entry_id", "message_id", "country", wait_us.alias("wait_us")
    )


def denial_delivery_check(
    lines: DataFrame, messages: DataFrame, timeout: timedelta = PUBLISH_TIMEOUT
) -> DataFrame:
    """Return the denials (``side`` "log") and events (``side`` "topic") that do not have exactly one match.

    Matches are defined as in :func:`match_denial_records`, but are counted with a sweep line instead of a join.
    Each record emits the start and end of the interval in which it would match the other side, and a running
    total gives the number of open intervals at each record's own timestamp. The cost of a burst of identical
    denials is therefore proportional to its row count.
    """
    start_kind, query_kind, end_kind = 0, 1, 2
    side = col("side")
    timeout_us = to_microseconds(timeout)
    other_side = when(side == "log", "topic").otherwise("log")
    start_offset = when(side == "log", -timeout_us).otherwise(0)

    def build_marker(target_side: Column, offset_us: Column | int, kind: int) -> Column:
        return struct(
            target_side.alias("side"),
            (unix_micros("at") + offset_us).alias("at"),
            lit(kind).alias("kind"),
        )

    markers = array(
        build_marker(other_side, start_offset, start_kind),
        build_marker(side, 0, query_kind),
        build_marker(other_side, start_offset + timeout_us, end_kind),
    )
    timeline = (
        collect_denial_records(lines, messages)
        .distinct()
        .select("request", "id", inline(markers))
    )
    # An event with an unparseable timestamp opens no interval and its query sorts first, so it has no match.
    delta = (
        when(col("at").isNull(), 0)
        .when(col("kind") == start_kind, 1)
        .when(col("kind") == end_kind, -1)
    )
    match_counts = with_running_total(
        timeline, ["request", "side"], ["at", "kind", "id"], delta, "matches"
    )
    return match_counts.filter(
        (col("kind") == query_kind) & (col("matches") != 1)
    ).select("side", "id", "matches")
