"""Classify web requests and build their responses from an object store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    substring_index,
    upper,
    when,
)

from linkflow.functions.html import DEFAULT_PREFIX, normalize_prefix
from linkflow.functions.json_objects import to_json_line
from linkflow.functions.text import coalesce_empty, escape_regex, strip
from linkflow.functions.times import format_iso_timestamp
from linkflow.plans.scratch import stage
from linkflow.plans.sizes import is_small
from linkflow.plans.skew import skew_aware_join, prefilter

# The default country denylist, which a policy can override.
DENIED_COUNTRIES = (
    "Cuba",
    "Iran",
    "Iraq",
    "Libya",
    "Myanmar",
    "North Korea",
    "Sudan",
    "Syria",
    "Zimbabwe",
)

# Content types for served objects and error responses.
OBJECT_CONTENT_TYPE = "text/html; charset=utf-8"
ERROR_CONTENT_TYPE = "text/plain; charset=utf-8"


@dataclass(frozen=True)
class AccessPolicy:
    """The ``prefix`` that objects are served from and the ``denylist`` of countries, matched exactly."""

    prefix: str = DEFAULT_PREFIX
    denylist: tuple[str, ...] = DENIED_COUNTRIES


@dataclass(frozen=True)
class Outcome:
    event_type: str
    status: int
    error_text: str | None
    log_fields: tuple[str, ...]

    @property
    def applies(self) -> Column:
        """Whether a classified request or a log record has this outcome."""
        return col("event_type") == self.event_type


# The five outcomes in evaluation order, each with its status, response text and logged fields.
NOT_IMPLEMENTED = Outcome(
    "not_implemented", 501, "Not Implemented\n", ("method", "path")
)
FORBIDDEN_COUNTRY = Outcome(
    "forbidden_country", 400, "Permission denied\n", ("country", "file", "remote_addr")
)
BAD_REQUEST = Outcome("bad_request", 400, "Missing file name\n", ("reason",))
NOT_FOUND = Outcome("not_found", 404, "Not Found\n", ("file", "object"))
OK = Outcome("ok", 200, None, ("file", "object", "size"))
OUTCOMES = (NOT_IMPLEMENTED, FORBIDDEN_COUNTRY, BAD_REQUEST, NOT_FOUND, OK)


def resolve_files(requests: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add the requested ``file``, possibly empty, and the ``object_name`` it is stored under, if any.

    The ``file`` parameter takes precedence over the last path segment. Leading slashes and one leading prefix are
    removed; nothing else is decoded or normalized.
    """
    normalized_prefix = normalize_prefix(prefix)
    file_param = strip("file_param")
    last_segment = substring_index(btrim(coalesce_empty("url_path"), lit("/")), "/", -1)
    raw_file = when(file_param != "", file_param).otherwise(last_segment)
    object_name = concat(lit(normalized_prefix), "file")
    return requests.withColumn(
        "file",
        regexp_replace(raw_file, rf"\A/*(?:{escape_regex(normalized_prefix)})?", ""),
    ).withColumn("object_name", when(col("file") != "", object_name))


def resolve_client_ips(requests: DataFrame) -> DataFrame:
    """Add ``client_ip``: the first forwarded address, even if empty, or ``remote_addr`` if nothing was forwarded."""
    first_forwarded = strip(substring_index("forwarded_for", ",", 1))
    is_forwarded = strip("forwarded_for") != ""
    return requests.withColumn(
        "client_ip", when(is_forwarded, first_forwarded).otherwise(col("remote_addr"))
    )


def resolve_request_fields(
    requests: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Add the upper-cased ``method``, the stripped ``country``, ``file``, ``object_name`` and ``client_ip``."""
    headers = {
        "method": upper(coalesce_empty("http_method")),
        "country": strip(coalesce_empty("country_header")),
    }
    return resolve_client_ips(resolve_files(requests.withColumns(headers), prefix))


def screen_requests(
    requests: DataFrame, policy: AccessPolicy = AccessPolicy()
) -> DataFrame:
    """Resolve the request fields and add the ``unsupported``, ``listed`` (denylisted country) and ``denied`` flags."""
    is_unsupported = col("method") != "GET"
    is_denylisted = col("country").isin(*policy.denylist)
    flags = {
        "unsupported": is_unsupported,
        "listed": is_denylisted,
        "denied": is_denylisted & ~is_unsupported,
    }
    return resolve_request_fields(requests, policy.prefix).withColumns(flags)


def reaches_object_store() -> Column:
    """Return whether a screened request is looked up in the object store, whether or not the object exists."""
    return ~col("unsupported") & ~col("listed") & col("object_name").isNotNull()


def filter_allowed_requests(
    requests: DataFrame, policy: AccessPolicy = AccessPolicy()
) -> DataFrame:
    """Screen the requests and keep those that reach the object store."""
    return screen_requests(requests, policy).filter(reaches_object_store())


def object_sizes(objects: DataFrame) -> DataFrame:
    """Return ``object_name`` and ``size_bytes`` from an object table, or from a catalog with precomputed sizes."""
    size = (
        col("size_bytes")
        if "size_bytes" in objects.columns
        else octet_length("body").cast("long")
    )
    return objects.select("object_name", size.alias("size_bytes"))


def lookup_objects(
    requests: DataFrame,
    object_details: DataFrame,
    policy: AccessPolicy = AccessPolicy(),
) -> DataFrame:
    """Screen the requests and left-join ``object_details``, adding its columns and a ``found`` flag."""
    lookup = object_details.withColumn("found", lit(True))
    joined = skew_aware_join(
        screen_requests(requests, policy),
        lookup,
        "object_name",
        "left",
        spread_by=["request_id"],
    )
    return joined.withColumn("found", col("found").isNotNull())


def with_outcome(enriched_requests: DataFrame) -> DataFrame:
    """Add the ``event_type`` and ``status`` of the first outcome that applies."""
    event_type = (
        when(col("unsupported"), NOT_IMPLEMENTED.event_type)
        .when(col("listed"), FORBIDDEN_COUNTRY.event_type)
        .when(col("object_name").isNull(), BAD_REQUEST.event_type)
        .when(~col("found"), NOT_FOUND.event_type)
        .otherwise(OK.event_type)
    )
    status = coalesce(*(when(outcome.applies, outcome.status) for outcome in OUTCOMES))
    return enriched_requests.withColumn("event_type", event_type).withColumn(
        "status", status
    )


def classify_requests(
    requests: DataFrame, objects: DataFrame, policy: AccessPolicy = AccessPolicy()
) -> DataFrame:
    """Add each request's resolved fields, ``found``, ``size_bytes`` and outcome without shuffling object bodies."""
    return with_outcome(lookup_objects(requests, object_sizes(objects), policy))


def stage_classified(classified: DataFrame) -> DataFrame:
    """Stage screened or classified requests, without their raw fields, for building responses, log lines and events."""
    return stage(
        classified.drop(
            "http_method",
            "file_param",
            "country_header",
            "forwarded_for",
            "remote_addr",
        )
    )


def build_responses(
    classified: DataFrame,
    objects: DataFrame,
    on: Sequence[str] = ("object_name",),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build each classified request's response: outcome, ``content_type``, ``body``, and body length and checksum.

    ``on`` is the join key for the bodies, and ``keep`` lists request columns to pass through. Unless ``objects`` is
    small, only the served bodies are hashed and joined; the requests are then read twice, so they should be staged.
    """
    # Compute checksums before the join: once per object instead of once per request.
    body_columns = *on, "body", md5("body").alias("body_md5")
    if is_small(objects):
        bodies = objects.select(*body_columns)
    else:
        bodies = stage(
            prefilter(objects, classified.filter(OK.applies).select(*on)).select(
                *body_columns
            )
        )
    joined = skew_aware_join(classified, bodies, on, "left", spread_by=["request_id"])
    errors = [outcome for outcome in OUTCOMES if outcome is not OK]
    error_body = coalesce(
        *(when(error.applies, error.error_text) for error in errors)
    ).cast("binary")
    body = coalesce(error_body, "body")
    return joined.select(
        "request_id",
        "ts",
        "event_type",
        "status",
        when(OK.applies, OBJECT_CONTENT_TYPE)
        .otherwise(ERROR_CONTENT_TYPE)
        .alias("content_type"),
        octet_length(body).cast("long").alias("body_bytes"),
        coalesce(md5(error_body), "body_md5").alias("body_md5"),
        body.alias("body"),
        *keep,
    )


def build_denial_events(
    requests: DataFrame, policy: AccessPolicy = AccessPolicy()
) -> DataFrame:
    """Build one message per denied request, with the request id as ``message_id`` and a UTF-8 JSON ``payload``."""
    return build_denial_messages(screen_requests(requests, policy))


def build_denial_messages(screened: DataFrame) -> DataFrame:
    """Like :func:`build_denial_events`, but for requests that are already screened or classified."""
    event = to_json_line(
        lit(FORBIDDEN_COUNTRY.event_type).alias("reason"),
        "country",
        "file",
        col("url_path").alias("path"),
        col("client_ip").alias("remote_addr"),
        format_iso_timestamp("ts").alias("ts"),
    )
    denied = screened.filter("denied")
    return denied.select(
        col("request_id").alias("message_id"), event.cast("binary").alias("payload")
    )


def client_ip_or_null() -> Column:
    """Return ``client_ip``, or null if it is empty and therefore identifies no client."""
    return nullif("client_ip", lit(""))


def bytes_served() -> Column:
    """Return the size of the object served for a classified request, or 0 if none was served."""
    return when(OK.applies, col("size_bytes")).otherwise(0)
