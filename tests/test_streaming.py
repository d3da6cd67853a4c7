"""Tests that streaming jobs match batch results despite out-of-order data, restarts and replayed micro-batches."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from linkflow.operators.audit import AUDIT_FIELDS, parse_audit_lines
from linkflow.queries import logs_sql, streams_sql
from linkflow.sources.folders import IdempotentFolderSink
from linkflow.sources.logs import AuditLog
from linkflow.sources.store import Store
from linkflow.sources.tables import (
    ACCESS_LINES,
    OBJECT_CHANGES,
    SITE_OBJECTS,
    TOPIC_MESSAGES,
    WEB_REQUESTS,
    Table,
)
from linkflow.sources.topics import FolderTopic
from linkflow.streaming import audit, link_upkeep, monitors, serving
from linkflow.streaming.job import StreamJob
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    write_stream_input,
    create_df,
    page,
    request,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("two_partitions")

NUM_INPUT_BATCHES = 3
EDGE_CASE_TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def delete_last_commits(checkpoint_dir: Path) -> None:
    """Delete each query's last commit file to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            file.unlink(missing_ok=True)


@pytest.fixture
def run_in_waves(spark, tmp_path):
    """Feed randomly ordered rows in batches, restarting the job for each and forcing a replay of the second batch."""

    def run(start_queries, *tables: Table) -> StreamJob:
        shuffled = {
            table: random.Random(5).sample(
                EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
            )
            for table in tables
        }
        for batch_index in range(NUM_INPUT_BATCHES):
            for table, rows in shuffled.items():
                write_stream_input(
                    tmp_path / table.name, table, rows[batch_index::NUM_INPUT_BATCHES]
                )
            with StreamJob(spark, str(tmp_path / "checkpoints")) as job:
                start_queries(
                    job,
                    *(
                        table.read_stream(spark, str(tmp_path / table.name))
                        for table in tables
                    ),
                )
            if batch_index == 1:
                delete_last_commits(tmp_path / "checkpoints")
        return job

    return run


def test_serving_matches_batch_result(spark, data, out, run_in_waves):
    topic = FolderTopic(f"{out}/topic")
    objects_df = SITE_OBJECTS.load(spark, data)
    job = run_in_waves(
        lambda job, df: serving.serve(
            job, df, objects_df, topic, f"{out}/a", f"{out}/b"
        ),
        WEB_REQUESTS,
    )
    responses_df = job.written("responses").drop("content_type", "body_md5", "body")
    assert_matches_sql(responses_df, streams_sql.SERVE_REQUESTS_STREAM, data)
    assert job.written("access_log").count() == responses_df.count()
    denied_df = responses_df.filter("event_type = 'forbidden_country'")
    assert collect_sorted_rows(
        topic.read(spark).select("message_id")
    ) == collect_sorted_rows(denied_df.select("request_id"))
    with pytest.raises(ValueError, match="belongs to a stream"):
        topic.publish(topic.read(spark), "batch")


def test_serving_distributes_skewed_key_across_tasks(spark, out, tmp_path, as_if_large):
    objects = [(f"html-pages/{n}.html", b"body") for n in range(1000)]
    requests = [request(n, f"/{n % 1000 if n % 3 else 0}.html") for n in range(30_000)]
    data_dir = write_data_folder(
        tmp_path, {SITE_OBJECTS: objects, WEB_REQUESTS: requests}
    )
    requests_df = WEB_REQUESTS.load_stream(spark, data_dir)
    topic = FolderTopic(f"{out}/topic")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "12"},
    ):
        with StreamJob(spark, f"{out}/checkpoints") as job:
            serving.serve(
                job,
                requests_df,
                SITE_OBJECTS.load(spark, data_dir),
                topic,
                f"{out}/responses",
                f"{out}/log",
            )
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in Path(out, "responses").glob("part-*")
    ]
    assert max(rows_per_task) < 0.2 * sum(rows_per_task)
    responses_df = job.written("responses").drop("content_type", "body_md5", "body")
    assert_matches_sql(responses_df, streams_sql.SERVE_REQUESTS_STREAM, data_dir)


def test_live_serving_with_time_ordered_changes_across_restarts(
    spark, data, out, tmp_path
):
    snapshot_df = SITE_OBJECTS.load(spark, data)
    topic = FolderTopic(f"{out}/topic")
    timeline = [
        (row[2], 0, OBJECT_CHANGES, row) for row in EDGE_CASE_TABLES[OBJECT_CHANGES]
    ]
    timeline += [
        (row[1], 1, WEB_REQUESTS, row) for row in EDGE_CASE_TABLES[WEB_REQUESTS]
    ]
    timeline.sort(key=lambda event: event[:2])
    for batch_index in range(NUM_INPUT_BATCHES):
        events = timeline[
            batch_index
            * len(timeline)
            // NUM_INPUT_BATCHES : (batch_index + 1)
            * len(timeline)
            // NUM_INPUT_BATCHES
        ]
        requests_df, changes_df = (
            table.read_stream(
                spark,
                write_stream_input(
                    tmp_path / table.name,
                    table,
                    [e[3] for e in events if e[2] is table],
                ),
            )
            for table in (WEB_REQUESTS, OBJECT_CHANGES)
        )
        with StreamJob(spark, str(tmp_path / "checkpoints")) as job:
            serving.serve_live(job, requests_df, snapshot_df, changes_df, topic, out)
        if batch_index == 1:
            delete_last_commits(tmp_path / "checkpoints")
    responses_df = job.written("responses")
    assert_matches_sql(
        responses_df.drop("content_type", "body"), streams_sql.SERVE_LIVE_STREAM, data
    )
    assert (
        job.written("access_log").count()
        == responses_df.filter("md5(body) = body_md5").count()
    )
    assert (
        topic.read(spark).count()
        == responses_df.filter("event_type = 'forbidden_country'").count()
    )


def test_repeated_bodies_are_not_stored_per_response(spark, out, tmp_path):
    objects = [
        (f"html-pages/{n}.html", random.Random(n).randbytes(100_000)) for n in range(20)
    ]
    requests = [request(n, f"/{n // 30}.html") for n in range(600)]
    data_dir = write_data_folder(
        tmp_path, {SITE_OBJECTS: objects, WEB_REQUESTS: requests}
    )
    requests_df = WEB_REQUESTS.load_stream(spark, data_dir)
    topic = FolderTopic(f"{out}/topic")
    with StreamJob(spark, f"{out}/checkpoints") as job:
        serving.serve(
            job,
            requests_df,
            SITE_OBJECTS.load(spark, data_dir),
            topic,
            f"{out}/responses",
            f"{out}/log",
        )
    assert (
        sum(file.stat().st_size for file in Path(out, "responses").glob("part-*"))
        < 3_000_000
    )


def test_auditing_matches_batch_result(spark, data, out, run_in_waves):
    log = AuditLog(spark, f"{out}/log")

    def start_queries(job, messages_df):
        clock = col("published_at")
        audit.audit_denials(
            job,
            messages_df,
            log,
            f"{out}/alerts",
            f"{out}/rejects",
            clock,
            f"{out}/errors",
        )
        audit.archive_messages(job, messages_df, f"{out}/archive")

    job = run_in_waves(start_queries, TOPIC_MESSAGES)
    assert_matches_sql(
        parse_audit_lines(log.read()).select(*AUDIT_FIELDS),
        streams_sql.AUDIT_DENIED_STREAM,
        data,
    )
    assert_same_rows(
        collect_sorted_rows(job.written("archive")), EDGE_CASE_TABLES[TOPIC_MESSAGES]
    )

    invalid_ids = {
        row[0] for row in fetch_sql_rows(logs_sql.DECODE_EVENTS, data) if not row[1]
    }
    expected_rejects = [
        row for row in EDGE_CASE_TABLES[TOPIC_MESSAGES] if row[0] in invalid_ids
    ]
    assert_same_rows(
        collect_sorted_rows(job.written("rejects").drop("problem")), expected_rejects
    )
    assert job.written("errors").filter(
        "line LIKE '[SERVICE2] error: message %'"
    ).count() == len(expected_rejects)
    actual_alerts = b"".join(
        Path(uri.removeprefix("file://")).read_bytes()
        for uri in job.written("alerts").inputFiles()
    )
    expected_alerts = "".join(
        f"{line}\n" for _, line in fetch_sql_rows(streams_sql.ALERT_LINES, data)
    )
    assert sorted(actual_alerts.decode().split("\n")) == sorted(
        expected_alerts.split("\n")
    )


def test_alert_and_audit_record_share_default_timestamp_after_replay(
    spark, out, tmp_path, monkeypatch
):
    log = AuditLog(spark, f"{out}/log")
    original_add = IdempotentFolderSink.add
    messages_df = TOPIC_MESSAGES.read_stream(
        spark, write_stream_input(tmp_path / "in", TOPIC_MESSAGES, [(1, at(), b"{}")])
    )

    def run() -> StreamJob:
        with StreamJob(spark, f"{out}/checkpoints") as job:
            audit.audit_denials(
                job, messages_df, log, f"{out}/alerts", f"{out}/rejects"
            )
        return job

    def fail_on_alerts(sink: IdempotentFolderSink, *args) -> None:
        if sink.path.endswith("alerts"):
            raise OSError("disk full")
        original_add(sink, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(IdempotentFolderSink, "add", fail_on_alerts)
        run()
    assert log.read().count() == 1
    (alert,), (record,) = (
        run().written("alerts").collect(),
        parse_audit_lines(log.read()).collect(),
    )
    assert (
        alert.line.endswith(f" event_ts={record.event_ts}")
        and record.event_ts == record.logged_at
    )


def test_denial_producer_and_audit_consumer_run_concurrently(
    spark, data, out, tmp_path
):
    topic = FolderTopic(f"{out}/topic")
    log = AuditLog(spark, f"{out}/log")
    requests_df = WEB_REQUESTS.read_stream(
        spark, write_stream_input(tmp_path / "in", WEB_REQUESTS, []), files_per_batch=1
    )
    for batch_index in range(2):
        write_stream_input(
            tmp_path / "in",
            WEB_REQUESTS,
            EDGE_CASE_TABLES[WEB_REQUESTS][batch_index::2],
        )
        with StreamJob(spark, f"{out}/checkpoints", every="100 milliseconds") as job:
            serving.publish_denials(job, requests_df, topic)
            audit.audit_denials(
                job, topic.subscribe(spark), log, f"{out}/alerts", f"{out}/rejects"
            )
            for query in job.queries:
                query.processAllAvailable()
            job.stop()
    records_df = parse_audit_lines(log.read()).select(*AUDIT_FIELDS).drop("logged_at")
    assert_matches_sql(records_df, streams_sql.DENY_AND_AUDIT_STREAM, data)


def test_deduplication_and_burst_detection_match_batch_results(
    spark, data, out, run_in_waves
):
    def start_queries(job, messages_df):
        audit.deduplicate_events(job, messages_df, f"{out}/events", f"{out}/rejects")
        audit.alert_on_bursts(job, messages_df, out)

    job = run_in_waves(start_queries, TOPIC_MESSAGES)
    assert_matches_sql(job.written("events"), streams_sql.DEDUP_EVENTS_STREAM, data)
    assert job.written("events").count() + job.written("rejected_once").count() == len(
        set(EDGE_CASE_TABLES[TOPIC_MESSAGES])
    )
    assert_matches_sql(
        Store(spark, out).read(audit.BURSTS), streams_sql.DENIAL_BURSTS_STREAM, data
    )


def test_deduplication_keeps_late_arriving_first_delivery(spark, out, tmp_path):
    for batch in (
        [(1, at(days=400), b"{}")],
        [(2, at(days=401), b"{}")],
        [(3, at(), b"{}"), (4, at(), b"{")],
    ):
        messages_df = TOPIC_MESSAGES.read_stream(
            spark, write_stream_input(tmp_path / "in", TOPIC_MESSAGES, batch)
        )
        with StreamJob(spark, f"{out}/checkpoints") as job:
            audit.deduplicate_events(
                job, messages_df, f"{out}/events", f"{out}/rejects"
            )
    assert [job.written(name).count() for name in ("events", "rejected_once")] == [3, 1]


def test_stream_join_stores_each_denial_and_event_once(spark, data, out, run_in_waves):
    run_in_waves(
        lambda job, *streams: audit.join_denials_to_events(job, *streams, out),
        ACCESS_LINES,
        TOPIC_MESSAGES,
    )
    assert_matches_sql(
        audit.read_denial_pairs(spark, out), streams_sql.DENIAL_MATCH_STREAM, data
    )
    state_df = Store(spark, out).read(audit.SIGHTINGS)
    num_rows_on_disk = sum(
        pq.read_metadata(file).num_rows
        for file in Path(out, audit.SIGHTINGS).rglob("part-*")
    )
    assert num_rows_on_disk == state_df.select("side", "id").distinct().count() > 0


def test_monitors_match_batch_results(spark, data, out, run_in_waves):
    def start_queries(job, requests_df):
        monitors.count_outcomes(
            job, requests_df, SITE_OBJECTS.load(spark, data), f"{out}/a"
        )
        monitors.count_object_hits(
            job, requests_df, SITE_OBJECTS.load(spark, data), f"{out}/b"
        )
        monitors.track_sessions(job, requests_df, f"{out}/c")

    run_in_waves(start_queries, WEB_REQUESTS)
    assert_matches_sql(
        Store(spark, f"{out}/a").read(monitors.WINDOWS_TABLE),
        streams_sql.OUTCOME_WINDOWS_STREAM,
        data,
    )
    assert_matches_sql(
        Store(spark, f"{out}/b").read(monitors.COUNTERS_TABLE),
        streams_sql.OBJECT_COUNTERS_STREAM,
        data,
    )
    assert_matches_sql(
        Store(spark, f"{out}/c").read(monitors.SESSIONS_TABLE),
        streams_sql.CLIENT_SESSIONS_STREAM,
        data,
    )


def test_incremental_link_graph_matches_batch_result(spark, data, out, run_in_waves):
    objects_df = SITE_OBJECTS.load(spark, data)
    run_in_waves(
        lambda job, changes_df: link_upkeep.maintain_link_graph(
            job, objects_df, changes_df, out
        ),
        OBJECT_CHANGES,
    )
    assert_matches_sql(
        link_upkeep.read_link_graph(spark, out),
        streams_sql.LINK_TABLE_UPKEEP_STREAM,
        data,
    )


def test_late_request_merges_sessions_and_checkpoint_mismatch_is_rejected(
    spark, out, tmp_path
):
    def run_sessionization(
        checkpoint_name: str, *minutes: int, store_path: str = out
    ) -> list[tuple]:
        input_dir = write_stream_input(
            tmp_path / "in",
            WEB_REQUESTS,
            [request(n, ts=at(minutes=n)) for n in minutes],
        )
        with StreamJob(spark, str(tmp_path / checkpoint_name)) as job:
            monitors.track_sessions(
                job, WEB_REQUESTS.read_stream(spark, input_dir), store_path
            )
        return [
            row[1:]
            for row in collect_sorted_rows(
                Store(spark, store_path).read(monitors.SESSIONS_TABLE)
            )
        ]

    assert run_sessionization("own", 0, 60) == [
        (at(), at(), 1),
        (at(hours=1), at(hours=1), 1),
    ]
    assert run_sessionization("own", 30) == [(at(), at(hours=1), 3)]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_sessionization("other", 90)
    with pytest.raises(StreamingQueryException, match="lacks batches"):
        run_sessionization("own", 120, store_path=str(tmp_path / "new"))


@pytest.fixture
def parts_touched(spark, out, tmp_path, monkeypatch):
    """Run a job on an initial batch, then on a single new row.

    For each table, return the number of partitions before the second batch and the number that batch read or wrote.
    """

    def group_partitions_by_table(folders) -> dict[str, set[str]]:
        partitions_by_table = defaultdict(set)
        for table, _, partition in (folder.split("/") for folder in folders):
            partitions_by_table[table].add(partition)
        return partitions_by_table

    def list_partition_folders() -> set[str]:
        return {
            str(folder.relative_to(out)) for folder in Path(out).glob("*/*/_part=*")
        }

    def run(
        start_queries, table: Table, initial_rows: list[tuple], new_row: tuple
    ) -> dict[str, tuple[int, int]]:
        scanned_folders, original_read = [], Store._read

        def spy_read(store: Store, table_metadata: dict, *args):
            scanned_folders.extend(table_metadata["folders"])
            return original_read(store, table_metadata, *args)

        monkeypatch.setattr(Store, "_read", spy_read)
        for rows in (initial_rows, [new_row]):
            existing_folders = list_partition_folders()
            scanned_folders.clear()
            with StreamJob(spark, str(tmp_path / "checkpoints")) as job:
                start_queries(
                    job,
                    table.read_stream(
                        spark, write_stream_input(tmp_path / "in", table, rows)
                    ),
                )
        touched_partitions = group_partitions_by_table(
            {*scanned_folders, *(list_partition_folders() - existing_folders)}
        )
        return {
            name: (len(partitions), len(touched_partitions[name]))
            for name, partitions in group_partitions_by_table(existing_folders).items()
        }

    return run


def test_single_request_touches_one_counter_partition(spark, out, parts_touched):
    objects_df = create_df(
        spark, [(f"html-pages/{n}.html", b"") for n in range(200)], SITE_OBJECTS.schema
    )
    start_queries = partial(monitors.count_object_hits, objects=objects_df, path=out)
    initial_rows = [request(n, f"/{n}.html") for n in range(200)]
    assert parts_touched(start_queries, WEB_REQUESTS, initial_rows, request(200)) == {
        monitors.COUNTERS_TABLE: (8, 1)
    }


def test_single_request_skips_session_partitions_of_earlier_days(out, parts_touched):
    initial_rows = [request(n, ts=at(days=n, hours=5)) for n in range(6)]
    new_row = request(6, ts=at(days=5, hours=5.1))
    assert parts_touched(
        partial(monitors.track_sessions, path=out), WEB_REQUESTS, initial_rows, new_row
    ) == {"sessions": (6, 1)}


def test_single_upload_touches_only_partitions_of_adjacent_pages(
    spark, out, parts_touched
):
    objects_df = create_df(
        spark,
        [(f"html-pages/{n}.html", page(n + 1)) for n in range(200)],
        SITE_OBJECTS.schema,
    )

    def start_queries(job: StreamJob, changes_df) -> None:
        link_upkeep.maintain_link_graph(job, objects_df, changes_df, out)

    partition_counts = parts_touched(
        start_queries, OBJECT_CHANGES, [], (1, "html-pages/200.html", at(), b"")
    )
    assert partition_counts[link_upkeep.MENTIONS] == (8, 1) and all(
        num_touched <= 2 for _, num_touched in partition_counts.values()
    )
    assert collect_sorted_rows(link_upkeep.read_link_graph(spark, out)) == [
        (n, 0, n + 1) for n in range(200)
    ]
