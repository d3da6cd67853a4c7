"""Tests for partition sizing and output compression in request jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from linkflow.jobs import serving as jobs
from linkflow.plans import tasks
from linkflow.plans.sizes import get_shuffle_partitions
from linkflow.queries import requests, streams
from linkflow.sources.tables import SITE_OBJECTS, WEB_REQUESTS
from linkflow.streaming import serving
from tests.support import request, settings, write_data_folder

NUM_REQUESTS = 300


@pytest.fixture
def data(tmp_path, monkeypatch):
    """Write a data folder and lower the target partition size so that its requests need 20 partitions."""
    request_rows = [
        request(request_id, peer=f"client {request_id}")
        for request_id in range(NUM_REQUESTS)
    ]
    data_dir = write_data_folder(
        tmp_path,
        {WEB_REQUESTS: request_rows, SITE_OBJECTS: [("html-pages/0.html", b"home")]},
    )
    monkeypatch.setattr(
        tasks,
        "STORED_BYTES_PER_PARTITION",
        (tmp_path / "web_requests.parquet").stat().st_size // 20,
    )
    return data_dir


def get_compression_codecs(df) -> set[str]:
    footers = [pq.read_metadata(uri.removeprefix("file:")) for uri in df.inputFiles()]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_live_micro_batch_scales_shuffle_partitions_and_uses_zstd(
    spark, data, monkeypatch
):
    observed = []
    original_stage_classified = serving.stage_classified

    def spy_stage_classified(df):
        staged_df = original_stage_classified(df)
        observed.append(
            (
                get_shuffle_partitions(df.sparkSession) >= 20,
                get_compression_codecs(staged_df),
            )
        )
        return staged_df

    monkeypatch.setattr(serving, "stage_classified", spy_stage_classified)
    assert streams.serve_live_stream(spark, data).count() == NUM_REQUESTS
    assert observed == [(True, {"ZSTD"})] * 2


def test_responses_use_zstd_regardless_of_session_codec(spark, data, tmp_path):
    sink = jobs.build_response_folder(str(tmp_path / "copy"))
    _, responses_df = jobs.answer_requests(
        WEB_REQUESTS.load(spark, data), SITE_OBJECTS.load(spark, data)
    )
    sink.add(responses_df, "all")
    assert (
        get_compression_codecs(sink.read(spark))
        == get_compression_codecs(streams.serve_requests_stream(spark, data))
        == {"ZSTD"}
    )


def test_serve_requests_scales_shuffle_partitions_and_restores_session_config(
    spark, data, monkeypatch
):
    partition_counts = []
    original_answer_requests = jobs.answer_requests
    original_conf = dict(spark.conf.getAll)
    monkeypatch.setattr(
        jobs,
        "answer_requests",
        lambda *args: partition_counts.append(get_shuffle_partitions(spark))
        or original_answer_requests(*args),
    )
    assert requests.serve_requests(spark, data).count() == NUM_REQUESTS
    assert partition_counts == [20] and dict(spark.conf.getAll) == original_conf


def test_sessionization_task_count_scales_with_input_size(spark, data, as_if_large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sessions_df = requests.client_sessions(spark, data)
    assert sessions_df.count() == NUM_REQUESTS and len(sessions_df.inputFiles()) >= 20
