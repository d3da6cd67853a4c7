"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkflow.operators.graph import LinkGraph
from linkflow.plans.sizes import SMALL_INPUT_SETTING
from linkflow.sources.tables import ALL_TABLES, GRAPH_EDGES, GRAPH_VERTICES, Table

START_TIME = datetime(2025, 3, 3, tzinfo=timezone.utc)

# Disable small-input optimizations and broadcast joins to simulate very large tables.
LARGE_INPUT_CONFIG = {
    SMALL_INPUT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    return _sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def make_edge_rows(adjacency: dict[int, list]) -> list[tuple]:
    return [
        (src, pos, dst)
        for src, targets in adjacency.items()
        for pos, dst in enumerate(targets)
    ]


def create_graph(spark: SparkSession, adjacency: dict[int, list]) -> LinkGraph:
    """Build a graph whose vertices are the keys of ``adjacency``."""
    vertices_df = create_df(
        spark, [(page_id,) for page_id in adjacency], GRAPH_VERTICES.schema
    )
    return LinkGraph.from_edges(
        vertices_df, create_df(spark, make_edge_rows(adjacency), GRAPH_EDGES.schema)
    )


def request(
    request_id: int,
    path: str | None = "/0.html",
    *,
    ts: datetime = START_TIME,
    method: str | None = "GET",
    file: str | None = None,
    country: str | None = None,
    forwarded: str | None = None,
    peer: str | None = "192.0.2.1",
) -> tuple:
    return request_id, ts, method, path, file, country, forwarded, peer


def page(*targets: object) -> bytes:
    return "".join(f'<a href="{target}.html">x</a>' for target in targets).encode()


def write_data_folder(data_dir: Path, rows_by_table: dict[Table, list[tuple]]) -> str:
    """Write every table as Parquet and return the directory. Tables not in ``rows_by_table`` are empty."""
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(rows_by_table.get(table, []), table.schema),
            table.path_in(str(data_dir)),
        )
    return str(data_dir)


def write_stream_input(source_dir: Path, table: Table, rows: list[tuple]) -> str:
    """Atomically add a Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(create_arrow_table(rows, table.schema), source_dir / ".draft")
    (source_dir / ".draft").rename(
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )
    return str(source_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table.path_in(data_dir)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(
        collect_sorted_rows(result_df),
        [tuple(row.values()) for row in expected.to_pylist()],
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point error due to summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffled_by(spark: SparkSession) -> Iterator[Counter]:
    """Yield shuffle write metrics (``rows`` and ``bytes``) for the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark soon evicts skipped stages from the status store. They wrote nothing, so ignore them.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )


@contextmanager
def read_by(spark: SparkSession) -> Iterator[Counter]:
    """Yield file input metrics (``bytes`` and ``rows``) and the ``shuffled`` row count, populated on exit."""
    sc, metrics = spark.sparkContext, Counter()
    scheduler = sc._jsc.sc().dagScheduler()
    first_stage_id = scheduler.nextStageId()
    # Vectored reads run on separate threads, so Spark's input metrics miss them.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    for stage_id in filter(
        sc.statusTracker().getStageInfo, range(first_stage_id, scheduler.nextStageId())
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            bytes=stage.inputBytes(),
            rows=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
        )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def ensure_timezone(value: object) -> object:
        return (
            value.replace(tzinfo=timezone.utc)
            if isinstance(value, datetime) and not value.tzinfo
            else value
        )

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(ensure_timezone, row)) for row in rows), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return (
        isinstance(got, float)
        and wanted is not None
        and math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    )
