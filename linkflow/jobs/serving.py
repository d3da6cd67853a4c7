"""Batch jobs that serve a table of web requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators.access_log import format_access_log_lines
from linkflow.operators.requests import (
    OK,
    AccessPolicy,
    filter_allowed_requests,
    build_responses,
    classify_requests,
    build_denial_messages,
    stage_classified,
)
from linkflow.plans.overlap import run_concurrently
from linkflow.plans.scratch import zstd_compression, scratch_scope
from linkflow.plans.sizes import estimate_input_bytes
from linkflow.plans.tasks import bounded_tasks
from linkflow.sources.folders import IdempotentFolderSink, create_text_sink
from linkflow.sources.locations import StoragePath
from linkflow.sources.parquet import RESPONSE_WRITE_OPTIONS
from linkflow.sources.published import PublishedSite
from linkflow.sources.sites import open_site
from linkflow.sources.tables import WEB_REQUESTS
from linkflow.sources.topics import open_topic

RESPONSE_SCHEMA = (
    "request_id long, ts timestamp, event_type string, status int, content_type string, "
    "body_bytes long, body_md5 string, body binary"
)
FINISHED_MARKER = "_FINISHED"


def serve_requests(
    spark: SparkSession,
    requests: str,
    object_store: str,
    topic: str,
    responses: str,
    access_log: str,
    policy: AccessPolicy = AccessPolicy(),
) -> DataFrame:
    """Write a response and a log line per request, publish an event per denial, and return the responses.

    Events are published last. The job is idempotent: a rerun completes an interrupted run without writing
    duplicates. ``responses`` must be a new directory or the output of a previous run on the same request files.
    """
    denial_topic = open_topic(topic)
    with scratch_scope(spark):
        site = open_site(spark, object_store)
        requests_df = WEB_REQUESTS.read(spark, requests)
        response_sink = build_response_folder(responses)
        output_path = StoragePath(spark, responses)
        run_id = hashlib.sha256(
            repr(
                (
                    output_path.uri,
                    sorted(requests_df.inputFiles()),
                    estimate_input_bytes(requests_df),
                )
            ).encode()
        ).hexdigest()
        if set(response_sink.labels(spark)) - {run_id}:
            raise ValueError(
                f"{responses} already holds the responses to other requests"
            )
        if not (output_path / FINISHED_MARKER).exists():
            with bounded_tasks(requests_df), zstd_compression(spark):
                classified_df, responses_df = answer_requests(requests_df, site, policy)
                run_concurrently(
                    spark,
                    lambda: response_sink.add(responses_df, run_id),
                    lambda: create_text_sink(access_log, "log_line").add(
                        format_access_log_lines(classified_df), run_id
                    ),
                )
            denial_topic.publish(build_denial_messages(classified_df), run_id)
            output_path.publish_text(FINISHED_MARKER, run_id)
    return response_sink.read(spark)


def answer_requests(
    requests: DataFrame,
    site: DataFrame | PublishedSite,
    policy: AccessPolicy = AccessPolicy(),
) -> tuple[DataFrame, DataFrame]:
    """Classify and materialize the requests, and return them along with their responses.

    A DataFrame of objects is scanned. For a published site, reads are pruned to the catalog entries for the
    allowed requests, and then to the bodies being served.
    """
    if isinstance(site, DataFrame):
        classified_df = stage_classified(classify_requests(requests, site, policy))
        return classified_df, build_responses(classified_df, site)
    sizes_df = site.sizes_near(filter_allowed_requests(requests, policy))
    classified_df = stage_classified(classify_requests(requests, sizes_df, policy))
    return classified_df, build_responses(
        classified_df, site.bodies_near(classified_df.filter(OK.applies))
    )


def build_response_folder(path: str, *extra_columns: str) -> IdempotentFolderSink:
    return IdempotentFolderSink(
        path,
        ", ".join([RESPONSE_SCHEMA, *extra_columns]),
        options=RESPONSE_WRITE_OPTIONS,
    )


def write_access_log(
    requests: DataFrame,
    objects: DataFrame,
    path: str,
    policy: AccessPolicy = AccessPolicy(),
) -> None:
    """Write the access log for ``requests`` as UTF-8 JSON Lines files to ``path``, which must not exist yet."""
    format_access_log_lines(classify_requests(requests, objects, policy)).write.text(
        path
    )
