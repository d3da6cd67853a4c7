"""Convert access-denied events from a topic into alerts and audit log records, and report on the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    current_timestamp,
    format_string,
    lit,
    md5,
    octet_length,
    struct,
    unix_micros,
    when,
)

from linkflow.functions.json_objects import flag_valid_json, to_json_line, parse_objects
from linkflow.functions.text import decode_utf8, coalesce_empty
from linkflow.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    to_utc_date,
)
from linkflow.operators.requests import FORBIDDEN_COUNTRY
from linkflow.operators.statistics import summarize

EVENT_FIELDS = ("country", "file", "path", "remote_addr", "event_ts")
AUDIT_FIELDS = ("service", "event_type", *EVENT_FIELDS, "logged_at")

# Service name for audit records, alert format string, and the placeholder for nulls in alerts.
SERVICE_NAME = "service2"
ALERT_FORMAT = "[SERVICE2] forbidden request blocked: country=%s file=%s path=%s remote=%s event_ts=%s"
ALERT_NULL = "None"

# Prefix of the error line for a rejected message, and the description of each error code.
ERROR_PREFIX = "[SERVICE2] error: "
PROBLEM_DESCRIPTIONS = {
    "empty": "has an empty payload",
    "not_object": "holds a JSON value that is not an object",
    "not_json": "is not valid JSON",
}


def decode_events(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Decode each payload into event fields, adding a ``valid`` flag that is true if it is a single JSON object.

    Defaults apply only to missing keys; explicit nulls are preserved. ``clock`` defaults to the current timestamp.
    It is the fallback for ``event_ts`` and is also returned as the string column ``logged_at``.
    """
    now = format_iso_timestamp(current_timestamp() if clock is None else clock)
    keys = ("country", "file", "path", "remote_addr", "ts")
    parsed, event = parse_objects(messages, decode_utf8(col("payload")), keys)
    return parsed.select(
        *messages.columns,
        event.valid.alias("valid"),
        event.text("country", lit("unknown")).alias("country"),
        event.text("file", lit("unknown")).alias("file"),
        event.text("path", lit("")).alias("path"),
        event.text("remote_addr", lit("")).alias("remote_addr"),
        event.text("ts", now).alias("event_ts"),
        now.alias("logged_at"),
    )


def decode_valid_events(messages: DataFrame) -> DataFrame:
    """Return the valid messages, decoded with ``published_at`` as the clock so that replays are deterministic."""
    decoded = decode_events(messages, clock=col("published_at"))
    return decoded.filter("valid").select("message_id", "published_at", *EVENT_FIELDS)


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and a ``problem`` code from ``PROBLEM_DESCRIPTIONS``."""
    rejected = decoded.filter(~col("valid")).select(
        "message_id", "published_at", "payload"
    )
    payload_text = coalesce_empty(decode_utf8(col("payload")))
    error_code = when(btrim(payload_text, lit(" \t\r\n")) == "", "empty").when(
        col("is_json"), "not_object"
    )
    flagged = flag_valid_json(rejected, payload_text, "is_json")
    return flagged.select(
        *rejected.columns, error_code.otherwise("not_json").alias("problem")
    )


def format_error_lines(rejected: DataFrame) -> DataFrame:
    """Return a human-readable error ``line`` for each rejected message."""
    reason = coalesce(
        *(
            when(col("problem") == code, text)
            for code, text in PROBLEM_DESCRIPTIONS.items()
        )
    )
    return rejected.select(
        format_string(ERROR_PREFIX + "message %s %s", "message_id", reason).alias(
            "line"
        )
    )


def count_deliveries(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per message with ``extra_cols``, its payload size and checksum, and its ``deliveries`` count."""
    payload_size = octet_length("payload").cast("long").alias("payload_bytes")
    group_keys = (
        "message_id",
        "published_at",
        *extra_cols,
        payload_size,
        md5("payload").alias("payload_md5"),
    )
    return messages.groupBy(*group_keys).agg(count("*").alias("deliveries"))


def format_alert_lines(decoded: DataFrame) -> DataFrame:
    """Return ``message_id`` and a human-readable alert ``line`` for each valid message."""
    format_args = (coalesce(name, lit(ALERT_NULL)) for name in EVENT_FIELDS)
    return decoded.filter("valid").select(
        "message_id", format_string(ALERT_FORMAT, *format_args).alias("line")
    )


def format_audit_log_lines(decoded: DataFrame) -> DataFrame:
    """Serialize the audit record of each valid message as a JSON ``log_line``."""
    constants = {
        "service": lit(SERVICE_NAME),
        "event_type": lit(FORBIDDEN_COUNTRY.event_type),
    }
    return (
        decoded.filter("valid")
        .withColumns(constants)
        .select(to_json_line(*AUDIT_FIELDS).alias("log_line"))
    )


def parse_audit_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``log_line`` into string fields, adding a ``valid`` flag that is true if it is a single JSON object."""
    parsed, record = parse_objects(lines, col("log_line"), AUDIT_FIELDS)
    fields = (record.text(name).alias(name) for name in AUDIT_FIELDS)
    return parsed.select(*lines.columns, record.valid.alias("valid"), *fields)


def compact_audit_records(parsed: DataFrame) -> DataFrame:
    """Deduplicate redelivered events, keeping the first line of each and counting its occurrences in ``copies``."""
    events = (
        parsed.filter("valid")
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.min(struct("line_no", "logged_at")).alias("first"),
            count("*").alias("copies"),
        )
    )
    return events.select("first.line_no", *EVENT_FIELDS, "first.logged_at", "copies")


def audit_lag_daily(parsed: DataFrame) -> DataFrame:
    """Compute exact statistics of the event-to-log lag in microseconds, per UTC day of ``logged_at``."""
    logged_at = parse_iso_timestamp(col("logged_at"))
    event_ts = parse_iso_timestamp(col("event_ts"))
    lags = parsed.select(
        to_utc_date(logged_at).alias("day"),
        (unix_micros(logged_at) - unix_micros(event_ts)).alias("lag"),
    )
    renames = {
        name: f"{name}_us" for name in ("min", "max", "avg", "median", "quintiles")
    }
    return summarize(lags, "lag", by=["day"]).withColumnsRenamed(
        {"count": "records", **renames}
    )
