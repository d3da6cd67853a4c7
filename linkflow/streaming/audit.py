"""Streaming consumers for denial events.

Late rows are never dropped, so the stateful jobs set no watermark and retain their keys indefinitely. State is
held in RocksDB or a table store and is partitioned across the cluster by key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, every, explode, lit

from linkflow.functions.times import period_start
from linkflow.operators.audit import (
    format_alert_lines,
    format_audit_log_lines,
    decode_events,
    format_error_lines,
    decode_valid_events,
    get_rejected_messages,
)
from linkflow.operators.denials import (
    PUBLISH_TIMEOUT,
    collect_denial_records,
    match_denial_records,
)
from linkflow.plans.scratch import stage
from linkflow.plans.skew import deduplicate_by_id
from linkflow.sources.folders import IdempotentFolderSink, create_text_sink
from linkflow.sources.locations import StoragePath
from linkflow.sources.logs import AuditLog
from linkflow.sources.store import Transaction, Store, partition_by_period
from linkflow.sources.tables import TOPIC_MESSAGES
from linkflow.streaming.job import StreamJob

BURSTS, SIGHTINGS = "bursts", "sightings"


def archive_messages(job: StreamJob, messages: DataFrame, archive_path: str) -> None:
    """Append every delivery, valid or not, to the archive table with its raw payload."""
    job.append("archive", messages, archive_path)


def audit_denials(
    job: StreamJob,
    messages: DataFrame,
    log: AuditLog,
    alerts_path: str,
    rejects_path: str,
    clock: Column | None = None,
    errors_path: str | None = None,
) -> None:
    """Append an audit record and an alert for every valid delivery, and quarantine the rest in ``rejects_path``.

    Each delivery is decoded and timestamped once, so its audit record and alert share a timestamp. Rejected messages
    retain their raw payload and rejection reason, and are also logged to ``errors_path`` if provided. Offsets are
    committed after the output files, so a message is considered consumed only once it is persisted.
    """

    def build_outputs(batch_df: DataFrame, _: str) -> dict[str, DataFrame]:
        decoded_df = stage(batch_df)
        outputs = {
            "audit_log": format_audit_log_lines(decoded_df),
            "alerts": format_alert_lines(decoded_df).select("line"),
        }
        return outputs | _build_reject_outputs(get_rejected_messages(decoded_df))

    sinks = {
        "audit_log": create_text_sink(log.live_folder, "log_line"),
        "alerts": create_text_sink(alerts_path, "line"),
    }
    job.fan_out(
        "audit",
        decode_events(messages, clock),
        build_outputs,
        sinks | _create_reject_sinks(rejects_path, errors_path),
    )


def quarantine_invalid_messages(
    job: StreamJob, messages: DataFrame, rejects_path: str, errors_path: str
) -> None:
    """Write each invalid delivery to ``rejects_path`` with its payload and reason, and log it to ``errors_path``."""
    rejected_df = get_rejected_messages(decode_events(messages))
    sinks = _create_reject_sinks(rejects_path, errors_path)
    job.fan_out(
        "reasons", rejected_df, lambda df, _: _build_reject_outputs(stage(df)), sinks
    )


def write_alerts(
    job: StreamJob,
    messages: DataFrame,
    text_path: str,
    table_path: str | None = None,
    clock: Column | None = None,
) -> None:
    """Write a text alert for every valid delivery, and optionally store it with its message ID in ``table_path``."""
    sinks = {"alerts": create_text_sink(text_path, "line")}
    if table_path is not None:
        sinks["alert_table"] = IdempotentFolderSink(
            table_path, "message_id long, line string"
        )
    alerts_df = format_alert_lines(decode_events(messages, clock))
    job.fan_out(
        "alerts",
        alerts_df,
        lambda df, _: {"alerts": df.select("line"), "alert_table": df},
        sinks,
    )


def deduplicate_events(
    job: StreamJob, messages: DataFrame, events_path: str, rejects_path: str
) -> None:
    """Deduplicate by message ID with no watermark. Valid messages go to ``events_path``, others to ``rejects_path``."""
    job.append(
        "events",
        deduplicate_by_id(decode_valid_events(messages), "message_id"),
        events_path,
    )
    job.append(
        "rejected_once",
        deduplicate_by_id(get_rejected_messages(decode_events(messages)), "message_id"),
        rejects_path,
    )


def alert_on_bursts(
    job: StreamJob,
    messages: DataFrame,
    path: str,
    window: timedelta = timedelta(minutes=10),
    min_denials: int = 5,
) -> None:
    """Upsert one row into the ``bursts`` table for each address and window with at least ``min_denials`` messages."""
    key_cols = ["remote_addr", "window_start"]
    events_df = decode_valid_events(messages).filter(col("remote_addr") != "")
    bursts_df = (
        deduplicate_by_id(
            events_df.select("message_id", "published_at", "remote_addr"), "message_id"
        )
        .groupBy(
            "remote_addr", period_start("published_at", window).alias("window_start")
        )
        .agg(
            count("*").alias("denials"),
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
        )
        .filter(col("denials") >= min_denials)
    )

    def upsert_bursts(updates_df: DataFrame, _: Store, txn: Transaction) -> None:
        txn.upsert(
            BURSTS, updates_df, key_cols, layout=partition_by_period("window_start")
        )

    job.maintain(BURSTS, bursts_df, path, upsert_bursts, output_mode="update")


def join_denials_to_events(
    job: StreamJob, lines: DataFrame, messages: DataFrame, path: str
) -> None:
    """Join logged denials to their events, appending each pair to ``path``/pairs once both arrive, in either order.

    Denials and events are deduplicated and stored in daily partitions. Each batch is joined only against records
    in the same or adjacent ``PUBLISH_TIMEOUT`` time slots.
    """
    pairs_sink = _create_pairs_sink(path)
    is_new = col("is_new")

    def process_batch(batch_df: DataFrame, store: Store, txn: Transaction) -> None:
        incoming_df = stage(
            batch_df.distinct().withColumn("slot", period_start("at", PUBLISH_TIMEOUT))
        )
        records = incoming_df.withColumn("is_new", lit(True))
        if SIGHTINGS in store:
            candidate_slots = array(
                *(col("slot") + offset * PUBLISH_TIMEOUT for offset in (-1, 0, 1))
            )
            existing_df = store.read(
                SIGHTINGS,
                matching=incoming_df.select(explode(candidate_slots).alias("slot")),
            )
            combined_df = records.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
            records = stage(
                combined_df.groupBy(*incoming_df.columns).agg(
                    every(is_new).alias("is_new")
                )
            )
        pairs_df = match_denial_records(records.filter(is_new), records).union(
            match_denial_records(records.filter(~is_new), records.filter(is_new))
        )
        pairs_sink.add(pairs_df, f"commit-{txn.version}")
        txn.upsert(
            SIGHTINGS,
            records.filter(is_new).drop("is_new"),
            ["slot", "side", "id"],
            layout=partition_by_period("slot"),
        )

    StoragePath(job.spark, pairs_sink.path).make_folder()
    job.maintain(
        SIGHTINGS,
        collect_denial_records(lines, messages).dropna(subset="at"),
        path,
        process_batch,
    )


def read_denial_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Return the pairs matched so far by :func:`join_denials_to_events`."""
    return _create_pairs_sink(path).read(spark)


def _create_pairs_sink(path: str) -> IdempotentFolderSink:
    return IdempotentFolderSink(
        f"{path}/pairs", "entry_id long, message_id long, country string, wait_us long"
    )


def _build_reject_outputs(rejected_df: DataFrame) -> dict[str, DataFrame]:
    return {"rejects": rejected_df, "errors": format_error_lines(rejected_df)}


def _create_reject_sinks(
    rejects_path: str, errors_path: str | None
) -> dict[str, IdempotentFolderSink]:
    sinks = {
        "rejects": IdempotentFolderSink(
            rejects_path, f"{TOPIC_MESSAGES.schema}, problem string"
        )
    }
    return (
        sinks
        if errors_path is None
        else sinks | {"errors": create_text_sink(errors_path, "line")}
    )
