"""Tests that log jobs are idempotent and quarantine invalid records. Malformed lines and payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from linkflow.jobs import logs
from linkflow.operators.audit import format_alert_lines, decode_events
from linkflow.sources.logs import AuditLog
from linkflow.sources.store import Store
from linkflow.sources.tables import ACCESS_LINES, AUDIT_LINES, TOPIC_MESSAGES
from tests.support import START_TIME, create_df, collect_sorted_rows

NOW = START_TIME.isoformat()
EXISTING_LINES = [(1, ""), (4, '{"cut'), (5, '{"cut')]


def create_messages_df(spark, *messages: tuple[int, bytes]):
    return create_df(
        spark,
        [(message_id, START_TIME, payload) for message_id, payload in messages],
        TOPIC_MESSAGES.schema,
    )


def test_alert_line_formats_defaults_and_nulls(spark):
    events_df = decode_events(
        create_messages_df(spark, (1, b'{"country":null,"File":"x"}')),
        col("published_at"),
    )
    expected_line = f"[SERVICE2] forbidden request blocked: country=None file=unknown path= remote= event_ts={NOW}"
    assert collect_sorted_rows(format_alert_lines(events_df)) == [(1, expected_line)]


def test_clock_defaults_to_current_time(spark):
    event = decode_events(create_messages_df(spark, (1, b"{}"))).first()
    assert event.event_ts == event.logged_at
    assert abs(
        datetime.fromisoformat(event.logged_at) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_rejected_messages_preserve_raw_payload(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    logs.store_decoded_events(
        create_messages_df(spark, (1, b"{}"), (2, b"\xff\x00")), store
    )
    assert collect_sorted_rows(store.read(logs.REJECTS)) == [
        (2, START_TIME, b"\xff\x00", "not_json")
    ]


def test_reingestion_appends_only_new_entries(spark, tmp_path):
    valid_line = json.dumps({"event_type": "not_found", "ts": NOW})
    lines = [(1, valid_line), (1, valid_line), (2, "oops"), (3, valid_line), (4, None)]
    for batch in (lines[:3], lines, lines):
        logs.ingest_access_log(
            create_df(spark, batch, ACCESS_LINES.schema), Store(spark, str(tmp_path))
        )
    store = Store(spark, str(tmp_path))
    assert collect_sorted_rows(store.read(logs.RECORDS).select("entry_id", "ts")) == [
        (1, START_TIME),
        (3, START_TIME),
    ]
    assert collect_sorted_rows(store.read(logs.REJECTS)) == [
        (2, "not_json", "oops"),
        (4, "not_json", None),
    ]


def test_append_backlog_logs_each_delivery_once(spark, tmp_path):
    log = AuditLog(spark, str(tmp_path / "new"))
    clock = col("published_at")
    backlog = [(1, b'{"file":null}'), (1, b'{"file":null}'), (2, b"[]")]
    assert collect_sorted_rows(log.read()) == []
    assert logs.append_backlog(create_messages_df(spark, *backlog), log, clock) == 3
    assert logs.append_backlog(create_messages_df(spark, *backlog), log, clock) == 0
    assert (
        logs.append_backlog(create_messages_df(spark, *backlog, backlog[0]), log, clock)
        == 1
    )

    defaults = {
        "country": "unknown",
        "file": None,
        "path": "",
        "remote_addr": "",
        "event_ts": NOW,
        "logged_at": NOW,
    }
    expected_record = {
        "service": "service2",
        "event_type": "forbidden_country",
        **defaults,
    }
    assert [json.loads(line) for _, line in collect_sorted_rows(log.read())] == [
        expected_record
    ] * 3
    assert collect_sorted_rows(log.archive.read(logs.REJECTS)) == [
        (2, START_TIME, b"[]", "not_object")
    ]


def test_failed_append_leaves_log_unchanged(spark, tmp_path):
    log = AuditLog(spark, str(tmp_path))
    backlog_df = create_messages_df(spark, (1, b"{}"))
    for _ in range(2):
        log.import_lines(create_df(spark, EXISTING_LINES, AUDIT_LINES.schema))
    with pytest.raises(PySparkException):
        logs.append_backlog(
            backlog_df, log, clock=raise_error("stopped").cast("timestamp")
        )
    assert collect_sorted_rows(log.read()) == EXISTING_LINES
    assert logs.append_backlog(backlog_df, log) == 1


def test_compaction_quarantines_malformed_lines(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    events_df = logs.compact_audit_log(
        create_df(spark, [*EXISTING_LINES, (7, "{}"), (6, "{ }")], AUDIT_LINES.schema),
        store,
    )
    assert collect_sorted_rows(events_df.select("line_no", "copies")) == [(6, 2)]
    assert collect_sorted_rows(store.read(logs.REJECTS)) == EXISTING_LINES
