"""Queries on the access log, the denial topic and the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkflow.jobs import logs as jobs
from linkflow.operators import access_log, audit, denials
from linkflow.operators.requests import OK
from linkflow.plans.scratch import new_scratch_path
from linkflow.sources.logs import AuditLog
from linkflow.sources.store import Store
from linkflow.sources.tables import ACCESS_LINES, AUDIT_LINES, TOPIC_MESSAGES


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw access log and return the typed records plus rejected entries with their rejection reasons."""
    store = Store(spark, new_scratch_path(spark, "access_log"))
    jobs.ingest_access_log(ACCESS_LINES.load(spark, data_dir), store)
    return (
        store.read(jobs.REJECTS)
        .drop("log_line")
        .unionByName(store.read(jobs.RECORDS), allowMissingColumns=True)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, outcomes and bytes served by hour, by day and overall."""
    lines = ACCESS_LINES.load(spark, data_dir)
    return access_log.traffic_rollup(
        access_log.extract_access_records(lines, "event_type", "ts", "size")
    )


def top_files_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently served files per day."""
    lines = ACCESS_LINES.load(spark, data_dir)
    return access_log.top_files_daily(
        access_log.extract_access_records(
            lines, "ts", "file", "size", event_type=OK.event_type
        )
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid topic messages to separate tables and return both, with event fields for valid ones."""
    store = Store(spark, new_scratch_path(spark, "events"))
    jobs.store_decoded_events(
        TOPIC_MESSAGES.load(spark, data_dir), store, clock=col("published_at")
    )
    valid = store.read(jobs.EVENTS).select(
        "message_id", lit(True).alias("valid"), *audit.EVENT_FIELDS
    )
    invalid = store.read(jobs.REJECTS).select("message_id", lit(False).alias("valid"))
    return valid.unionByName(invalid, allowMissingColumns=True)


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic backlog to the audit log and return existing lines as text and new ones as parsed fields."""
    log = AuditLog(spark, new_scratch_path(spark, "audit_log"))
    log.import_lines(AUDIT_LINES.load(spark, data_dir))
    jobs.append_backlog(
        TOPIC_MESSAGES.load(spark, data_dir), log, clock=col("published_at")
    )
    lines = log.read()
    is_existing = col("line_no").isNotNull()
    new_records = audit.parse_audit_lines(lines.filter(~is_existing)).select(
        *audit.EVENT_FIELDS, "logged_at"
    )
    return (
        lines.filter(is_existing)
        .toDF("line_no", "old_line")
        .unionByName(new_records, allowMissingColumns=True)
    )


def audit_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the audit log into a stored table with one row per event, and return it."""
    return jobs.compact_audit_log(
        AUDIT_LINES.load(spark, data_dir),
        Store(spark, new_scratch_path(spark, "audit_events")),
    )


def audit_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics for the lag between a denial and its audit log entry."""
    return audit.audit_lag_daily(
        audit.parse_audit_lines(AUDIT_LINES.load(spark, data_dir))
    )


def denial_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged denials with published events and return those that were lost, unlogged or duplicated."""
    return denials.denial_delivery_check(
        ACCESS_LINES.load(spark, data_dir), TOPIC_MESSAGES.load(spark, data_dir)
    )
