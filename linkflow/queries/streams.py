"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkflow.functions.json_objects import parse_objects
from linkflow.functions.text import decode_utf8
from linkflow.operators.audit import AUDIT_FIELDS, count_deliveries, parse_audit_lines
from linkflow.plans.scratch import new_scratch_path
from linkflow.sources.logs import AuditLog
from linkflow.sources.store import Store
from linkflow.sources.tables import (
    ACCESS_LINES,
    UNLIMITED_FILES,
    OBJECT_CHANGES,
    SITE_OBJECTS,
    TOPIC_MESSAGES,
    WEB_REQUESTS,
)
from linkflow.sources.topics import FolderTopic
from linkflow.streaming import audit, link_upkeep, monitors, serving
from linkflow.streaming.job import StreamJob


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve and log a stream of requests, publish denial events, and return the stored responses."""
    output_dir = new_scratch_path(spark, "serving")
    requests = WEB_REQUESTS.load_stream(spark, data_dir)
    objects = SITE_OBJECTS.load(spark, data_dir)
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        serving.serve(
            job,
            requests,
            objects,
            FolderTopic(f"{output_dir}/topic"),
            f"{output_dir}/responses",
            f"{output_dir}/access_log",
        )
    return job.written("responses").select(
        "request_id", "ts", "event_type", "status", "body_bytes"
    )


def serve_live_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of requests while applying uploads and deletions, and return the responses without bodies."""
    output_dir = new_scratch_path(spark, "serving")
    requests = WEB_REQUESTS.load_stream(spark, data_dir)
    snapshot = SITE_OBJECTS.load(spark, data_dir)
    changes = OBJECT_CHANGES.read_stream(
        spark, OBJECT_CHANGES.path_in(data_dir), UNLIMITED_FILES
    )
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        serving.serve_live(
            job,
            requests,
            snapshot,
            changes,
            FolderTopic(f"{output_dir}/topic"),
            output_dir,
        )
    return job.written("responses").drop("content_type", "body")


def publish_denied_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event per denied request and return each message's parsed fields and JSON key count."""
    output_dir = new_scratch_path(spark, "denials")
    topic = FolderTopic(f"{output_dir}/topic")
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        serving.publish_denials(job, WEB_REQUESTS.load_stream(spark, data_dir), topic)
    keys = ("reason", "country", "file", "path", "remote_addr", "ts")
    messages, event = parse_objects(
        topic.read(spark), decode_utf8(col("payload")), keys
    )
    return messages.select(
        *(event.text(key).alias(key) for key in keys),
        event.key_count.alias("key_count"),
    )


def audit_denied_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert and an audit log entry for each denial in the topic, and return the audit records."""
    output_dir = new_scratch_path(spark, "audit")
    log = AuditLog(spark, f"{output_dir}/log")
    messages = TOPIC_MESSAGES.load_stream(spark, data_dir)
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        audit.audit_denials(
            job,
            messages,
            log,
            f"{output_dir}/alerts",
            f"{output_dir}/rejects",
            clock=col("published_at"),
        )
    return parse_audit_lines(log.read()).select(*AUDIT_FIELDS)


def deny_and_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish denials to a topic, consume it to write alerts and the audit log, and return the audit records."""
    output_dir = new_scratch_path(spark, "audit")
    log = AuditLog(spark, f"{output_dir}/log")
    topic = FolderTopic(f"{output_dir}/topic")
    with StreamJob(spark, f"{output_dir}/publisher") as job:
        serving.publish_denials(job, WEB_REQUESTS.load_stream(spark, data_dir), topic)
    with StreamJob(spark, f"{output_dir}/subscriber") as job:
        audit.audit_denials(
            job,
            topic.subscribe(spark),
            log,
            f"{output_dir}/alerts",
            f"{output_dir}/rejects",
        )
    return parse_audit_lines(log.read()).select(*AUDIT_FIELDS).drop("logged_at")


def alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a human-readable alert for each denial in the topic and return the alerts with their message IDs."""
    output_dir = new_scratch_path(spark, "alerts")
    messages = TOPIC_MESSAGES.load_stream(spark, data_dir)
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        audit.write_alerts(
            job,
            messages,
            f"{output_dir}/text",
            f"{output_dir}/table",
            clock=col("published_at"),
        )
    return job.written("alert_table")


def reject_reasons_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return one row per message with its rejection reason."""
    output_dir = new_scratch_path(spark, "rejects")
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        audit.quarantine_invalid_messages(
            job,
            TOPIC_MESSAGES.load_stream(spark, data_dir),
            f"{output_dir}/rejects",
            f"{output_dir}/errors",
        )
    delivery_counts = count_deliveries(job.written("rejects"), "problem")
    return delivery_counts.select(
        "message_id",
        "published_at",
        "problem",
        "deliveries",
        "payload_bytes",
        "payload_md5",
    )


def dedup_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate at-least-once deliveries into a table with one row per valid message."""
    output_dir = new_scratch_path(spark, "events")
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        audit.deduplicate_events(
            job,
            TOPIC_MESSAGES.load_stream(spark, data_dir),
            f"{output_dir}/events",
            f"{output_dir}/rejects",
        )
    return job.written("events")


def denial_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client addresses denied at least five times within a ten-minute tumbling window."""
    output_dir = new_scratch_path(spark, "bursts")
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        audit.alert_on_bursts(
            job, TOPIC_MESSAGES.load_stream(spark, data_dir), output_dir
        )
    return Store(spark, output_dir).read(audit.BURSTS)


def denial_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams of logged denials and published events, and return each matched pair with its lag."""
    output_dir = new_scratch_path(spark, "pairs")
    lines = ACCESS_LINES.load_stream(spark, data_dir)
    messages = TOPIC_MESSAGES.load_stream(spark, data_dir)
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        audit.join_denials_to_events(job, lines, messages, output_dir)
    return audit.read_denial_pairs(spark, output_dir)


def outcome_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes served per outcome over one-hour windows that slide every 15 minutes."""
    output_dir = new_scratch_path(spark, "windows")
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        monitors.count_outcomes(
            job,
            WEB_REQUESTS.load_stream(spark, data_dir),
            SITE_OBJECTS.load(spark, data_dir),
            output_dir,
        )
    return Store(spark, output_dir).read(monitors.WINDOWS_TABLE)


def object_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of hits and bytes served for each stored object."""
    output_dir = new_scratch_path(spark, "counters")
    requests = WEB_REQUESTS.load_stream(spark, data_dir)
    objects = SITE_OBJECTS.load(spark, data_dir)
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        monitors.count_object_hits(job, requests, objects, output_dir)
    return Store(spark, output_dir).read(monitors.COUNTERS_TABLE)


def client_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each client's requests, handling out-of-order arrivals."""
    output_dir = new_scratch_path(spark, "sessions")
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        monitors.track_sessions(
            job, WEB_REQUESTS.load_stream(spark, data_dir), output_dir
        )
    return Store(spark, output_dir).read(monitors.SESSIONS_TABLE)


def link_table_upkeep_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of uploads and deletions to the site's link graph and return the resulting links."""
    output_dir = new_scratch_path(spark, "graph")
    objects = SITE_OBJECTS.load(spark, data_dir)
    changes = OBJECT_CHANGES.load_stream(spark, data_dir)
    with StreamJob(spark, f"{output_dir}/checkpoints") as job:
        link_upkeep.maintain_link_graph(job, objects, changes, output_dir)
    return link_upkeep.read_link_graph(spark, output_dir)
