"""Queries that serve web requests and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5, octet_length

from linkflow.functions.json_objects import parse_objects
from linkflow.jobs import serving
from linkflow.operators import caching, denials, requests, sessions, traffic
from linkflow.operators.access_log import RECORD_FIELDS
from linkflow.operators.changes import classify_as_of
from linkflow.operators.links import extract_links
from linkflow.plans.scratch import new_scratch_path
from linkflow.queries.inputs import (
    load_classified_requests,
    load_resolved_requests,
    load_site_pages,
)
from linkflow.sources.logs import read_lines
from linkflow.sources.published import PublishedSite
from linkflow.sources.tables import OBJECT_CHANGES, SITE_OBJECTS, WEB_REQUESTS


def resolve_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method, country, file, object name and client IP of each request."""
    resolved = load_resolved_requests(spark, data_dir)
    return resolved.select(
        "request_id", "method", "country", "file", "object_name", "client_ip"
    )


def screen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that use an unsupported method or come from a denylisted country."""
    screened = requests.screen_requests(WEB_REQUESTS.load(spark, data_dir))
    return screened.select("request_id", "unsupported", "listed", "denied")


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request and whether the requested object exists."""
    return load_classified_requests(spark, data_dir).select(
        "request_id", "event_type", "status", "found", "size_bytes"
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve and log all requests, publish denial events, and return the stored responses without bodies."""
    output_dir = new_scratch_path(spark, "serving")
    responses = serving.serve_requests(
        spark,
        requests=WEB_REQUESTS.path_in(data_dir),
        object_store=SITE_OBJECTS.path_in(data_dir),
        topic=f"{output_dir}/topic",
        responses=f"{output_dir}/responses",
        access_log=f"{output_dir}/access_log",
    )
    return responses.drop("ts", "body")


def write_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the access log and return each line's parsed fields and JSON key count."""
    path = new_scratch_path(spark, "access_log")
    serving.write_access_log(
        WEB_REQUESTS.load(spark, data_dir), SITE_OBJECTS.load(spark, data_dir), path
    )
    lines, entry = parse_objects(
        read_lines(spark, path), col("log_line"), RECORD_FIELDS
    )
    records = lines.select(
        *(entry.text(key).alias(key) for key in RECORD_FIELDS),
        entry.key_count.alias("key_count"),
    )
    return records.withColumn("size", col("size").cast("long"))


def serve_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request against the state of the object store as of the request timestamp."""
    return classify_as_of(
        *(
            table.load(spark, data_dir)
            for table in (WEB_REQUESTS, SITE_OBJECTS, OBJECT_CHANGES)
        )
    )


def object_store_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the site, fetch the objects for allowed requests, and return each object's found flag, size and MD5."""
    path = new_scratch_path(spark, "site")
    PublishedSite.publish(SITE_OBJECTS.load(spark, data_dir), path)
    fetched = PublishedSite.open(spark, path).fetch(
        requests.filter_allowed_requests(WEB_REQUESTS.load(spark, data_dir))
    )
    size = octet_length("body").cast("long").alias("size_bytes")
    return fetched.select("object_name", "found", size, md5("body").alias("body_md5"))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate cache TTLs of one minute, hour and day, and return the saved store reads and stale hits per day."""
    tables = (
        table.load(spark, data_dir)
        for table in (WEB_REQUESTS, SITE_OBJECTS, OBJECT_CHANGES)
    )
    return caching.cache_savings(*tables)


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested files that were not found, with the number of site pages linking to each."""
    return traffic.missing_files(
        load_classified_requests(spark, data_dir),
        extract_links(load_site_pages(spark, data_dir)),
    )


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests using a 30-minute inactivity timeout."""
    return sessions.client_sessions(load_classified_requests(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file-to-file transitions and flag those that match a link on the site."""
    transitions = sessions.extract_file_transitions(
        load_classified_requests(spark, data_dir)
    )
    return sessions.page_transitions(
        transitions, extract_links(load_site_pages(spark, data_dir))
    )


def denials_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denied requests and clients per day and country."""
    return denials.denials_by_country(WEB_REQUESTS.load(spark, data_dir))


def denial_then_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests served within ten minutes after a denial for the same client."""
    return denials.denial_then_success(load_classified_requests(spark, data_dir))


def denylist_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of denylisted countries that bypass the exact-match check."""
    return denials.denylist_near_misses(WEB_REQUESTS.load(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clients per day and per trailing week."""
    return traffic.approx_distinct_clients(load_resolved_requests(spark, data_dir))


def approx_frequent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that account for at least 0.2% of requests, with estimated counts."""
    return traffic.approx_frequent_files(load_resolved_requests(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily client retention, with cohorts defined by the day each client was first served."""
    return traffic.client_retention(load_classified_requests(spark, data_dir))
