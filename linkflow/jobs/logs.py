"""Jobs that ingest, append to and compact logs. Each quarantines invalid input in ``rejects`` instead of failing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from linkflow.functions.numbers import coalesce_zero
from linkflow.operators.access_log import RECORD_FIELDS, parse_access_lines
from linkflow.operators.audit import (
    EVENT_FIELDS,
    format_audit_log_lines,
    compact_audit_records,
    decode_events,
    parse_audit_lines,
    get_rejected_messages,
)
from linkflow.plans.ordered import explode_range
from linkflow.plans.scratch import reusable, stage, stage_and_measure
from linkflow.sources.logs import AuditLog
from linkflow.sources.store import Store

RECORDS = "records"
EVENTS = "events"
REJECTS = "rejects"
RECEIPTS = "receipts"


def ingest_access_log(lines: DataFrame, store: Store) -> None:
    """Append new entries to the typed ``records`` table, or to ``rejects`` with the raw line and reason if invalid."""
    is_valid = col("problem").isNull()
    entries_df = (
        parse_access_lines(lines)
        .withColumn("log_line", when(~is_valid, col("log_line")))
        .distinct()
    )
    if RECORDS in store:
        existing_ids_df = (
            store.read(RECORDS)
            .select("entry_id")
            .union(store.read(REJECTS).select("entry_id"))
        )
        entries_df = entries_df.join(existing_ids_df, "entry_id", "anti")
    staged_df = stage(entries_df)
    with store.commit() as txn:
        txn.append(
            RECORDS, staged_df.filter(is_valid).select("entry_id", *RECORD_FIELDS)
        )
        txn.append(
            REJECTS,
            staged_df.filter(~is_valid).select("entry_id", "problem", "log_line"),
        )


def store_decoded_events(
    messages: DataFrame, store: Store, clock: Column | None = None
) -> None:
    """Overwrite the ``events`` table with the valid deliveries in ``messages``, and ``rejects`` with the invalid ones."""
    decoded_df = reusable(decode_events(messages, clock))
    with store.commit() as txn:
        txn.replace(
            EVENTS,
            decoded_df.filter("valid").select(
                "message_id", "published_at", *EVENT_FIELDS
            ),
        )
        txn.replace(REJECTS, get_rejected_messages(decoded_df))


def append_backlog(
    messages: DataFrame, log: AuditLog, clock: Column | None = None
) -> int:
    """Append a line to ``log`` for each new valid delivery, and return the number of deliveries processed.

    Log lines have no message id, so ``receipts`` tracks the processed delivery count per message in the same commit.
    This makes replays idempotent: a repeated or overlapping backlog appends only deliveries beyond those counts.
    """
    archive = log.archive
    pending_df = messages.groupBy(*messages.columns).agg(count("*").alias("deliveries"))
    if RECEIPTS in archive:
        processed_df = (
            archive.read(RECEIPTS)
            .groupBy("message_id")
            .agg(F.sum("deliveries").alias("handled"))
        )
        pending_df = pending_df.join(processed_df, "message_id", "left")
        pending_df = pending_df.withColumn(
            "deliveries", col("deliveries") - coalesce_zero("handled")
        ).drop("handled")
    pending_df, metrics = stage_and_measure(
        pending_df.filter(col("deliveries") > 0),
        total=coalesce_zero(F.sum("deliveries")),
    )
    if metrics["total"]:
        decoded_df = reusable(
            decode_events(
                explode_range(pending_df, col("deliveries"), "delivery"), clock
            )
        )
        with archive.commit() as txn:
            txn.append(AuditLog.LINES, format_audit_log_lines(decoded_df), "text")
            txn.append(REJECTS, get_rejected_messages(decoded_df))
            txn.append(RECEIPTS, pending_df.select("message_id", "deliveries"))
    return metrics["total"]


def compact_audit_log(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the ``events`` table with one row per event in the numbered ``lines``, and return it."""
    parsed_df = reusable(parse_audit_lines(lines))
    with store.commit() as txn:
        txn.replace(
            REJECTS, parsed_df.filter(~col("valid")).select("line_no", "log_line")
        )
        return txn.replace(EVENTS, compact_audit_records(parsed_df))
