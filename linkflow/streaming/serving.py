"""Serve a stream of requests.

Each micro-batch is processed as a static table, with hot objects detected per batch. It reads only the catalog entries
and bodies that it requests, so its cost is independent of the site's size and the length of its change history.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linkflow.jobs.serving import answer_requests, build_response_folder
from linkflow.operators.access_log import format_access_log_lines
from linkflow.operators.changes import build_responses_as_of, classify_by_version
from linkflow.operators.requests import (
    OK,
    AccessPolicy,
    filter_allowed_requests,
    build_denial_events,
    reaches_object_store,
    screen_requests,
    stage_classified,
)
from linkflow.plans.scratch import new_scratch_path
from linkflow.sources.folders import create_text_sink
from linkflow.sources.published import PublishedSite
from linkflow.sources.topics import Topic
from linkflow.streaming.changing_site import VersionedSite
from linkflow.streaming.job import StreamJob


def serve(
    job: StreamJob,
    requests: DataFrame,
    objects: PublishedSite | DataFrame | Callable[[DataFrame], DataFrame],
    topic: Topic,
    responses: str,
    access_log: str,
    policy: AccessPolicy = AccessPolicy(),
) -> None:
    """Append a response and a log line for every request, and publish an event for every denial.

    If ``objects`` is a DataFrame, it is scanned for the first batch after each start and published to scratch space if
    a second batch arrives. A published site avoids both steps. A callable is invoked for each batch with the
    ``object_name`` of its requests, so that newly uploaded objects are served.
    """
    get_site = (
        _make_site_provider(objects)
        if isinstance(objects, DataFrame)
        else lambda: objects
    )

    def serve_batch(batch: DataFrame, _: str) -> dict[str, DataFrame]:
        site = (
            objects(filter_allowed_requests(batch, policy))
            if callable(objects)
            else get_site()
        )
        classified, responses_df = answer_requests(batch, site, policy)
        return {
            "responses": responses_df,
            "access_log": format_access_log_lines(classified),
        }

    sinks = {
        "responses": build_response_folder(responses),
        "access_log": create_text_sink(access_log, "log_line"),
    }
    job.fan_out("answers", requests, serve_batch, sinks)
    publish_denials(job, requests, topic, policy)


def serve_live(
    job: StreamJob,
    requests: DataFrame,
    snapshot: PublishedSite | DataFrame,
    changes: DataFrame,
    topic: Topic,
    output: str,
    policy: AccessPolicy = AccessPolicy(),
) -> None:
    """Like :func:`serve`, for a site initialized from ``snapshot`` and updated by a stream of uploads and deletions.

    Each request is served from its object's version as of the request time, based on the changes received so far.
    Responses are never revised, so read ``changes`` without a per-batch rate limit to keep them from lagging behind
    the requests. The folders ``responses``, ``access_log`` and ``changes`` are written under ``output``.
    """
    site = VersionedSite(PublishedSite.of(snapshot), f"{output}/changes")

    def serve_batch(batch: DataFrame, batch_label: str) -> dict[str, DataFrame]:
        site.take_in(
            batch.filter(col("change_id").isNotNull()).select(*changes.columns),
            batch_label,
        )
        batch_requests = batch.filter(col("change_id").isNull()).select(
            *requests.columns
        )
        screened = stage_classified(screen_requests(batch_requests, policy))
        versions = site.versions_for(screened.filter(reaches_object_store()))
        classified = stage_classified(classify_by_version(screened, versions))
        served = classified.filter(OK.applies).select(
            "object_name", "change_id", "seen.place"
        )
        responses = build_responses_as_of(classified, site.bodies_of(served))
        return {
            "responses": responses,
            "access_log": format_access_log_lines(classified),
        }

    sinks = {
        "responses": build_response_folder(f"{output}/responses", "change_id long"),
        "access_log": create_text_sink(f"{output}/access_log", "log_line"),
    }
    job.fan_out(
        "live_answers",
        requests.unionByName(changes, allowMissingColumns=True),
        serve_batch,
        sinks,
    )
    publish_denials(job, requests, topic, policy)


def publish_denials(
    job: StreamJob,
    requests: DataFrame,
    topic: Topic,
    policy: AccessPolicy = AccessPolicy(),
) -> None:
    """Publish an event for every denied request. Does not require an object store."""
    job.start("denials", topic.stream_writer(build_denial_events(requests, policy)))


def _make_site_provider(objects: DataFrame) -> Callable[[], DataFrame | PublishedSite]:
    """Build a provider that returns ``objects`` on the first call and a cached published site afterwards.

    Publishing costs more than one scan, so a single-batch run skips it.
    """
    call_counter = itertools.count()
    path = new_scratch_path(objects.sparkSession, "site")
    get_published_site = functools.cache(lambda: PublishedSite.publish(objects, path))
    return lambda: get_published_site() if next(call_counter) else objects
