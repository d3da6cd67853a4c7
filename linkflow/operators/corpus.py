"""Extract pages from stored objects, and catalog and validate a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    md5,
    octet_length,
    substr,
    when,
)

from linkflow.functions.html import (
    DEFAULT_PREFIX,
    normalize_prefix,
    build_page_name,
    parse_page_id,
)
from linkflow.functions.text import decode_utf8
from linkflow.plans.ordered import with_last_non_null


class MissingPagesError(ValueError):
    """Raised when a corpus is missing pages required by its declared page count."""


def scan_pages(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return the ``page_id``, ``size_bytes`` and decoded ``html`` of each object named ``PREFIX/ID.html``."""
    return scan_raw_pages(objects, prefix).withColumn("html", decode_utf8(col("html")))


def scan_raw_pages(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Like :func:`scan_pages`, but skip repairing invalid UTF-8, which link extraction does not need."""
    return objects.select(
        parse_page_id("object_name", prefix).alias("page_id"),
        octet_length("body").cast("long").alias("size_bytes"),
        col("body").cast("string").alias("html"),
    ).filter(col("page_id").isNotNull())


def pages_to_objects(pages: DataFrame, prefix: str = "") -> DataFrame:
    """Encode each page's HTML as a UTF-8 object named ``PREFIX/ID.html``; the inverse of :func:`scan_pages`."""
    return pages.select(
        build_page_name(col("page_id"), prefix).alias("object_name"),
        col("html").cast("binary").alias("body"),
    )


def require_pages(pages: DataFrame, page_count: int) -> DataFrame:
    """Return the rows for pages 0 to ``page_count - 1``, or raise :class:`MissingPagesError` if any are missing."""
    required_pages = pages.filter(col("page_id") < page_count)
    missing_count = page_count - required_pages.count()
    if missing_count > 0:
        missing_ids = (
            pages.sparkSession.range(page_count)
            .toDF("page_id")
            .join(required_pages, "page_id", "anti")
        )
        first_missing_id = missing_ids.agg(F.min("page_id")).first()[0]
        raise MissingPagesError(
            f"{missing_count} of {page_count} pages are missing, starting with {first_missing_id}.html"
        )
    return required_pages


def build_object_catalog(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return each object's size, checksum and the ``file`` name it is served as (null outside ``prefix``)."""
    name = col("object_name")
    normalized_prefix = normalize_prefix(prefix)
    return objects.select(
        name,
        when(
            name.startswith(normalized_prefix),
            substr(name, lit(len(normalized_prefix) + 1)),
        ).alias("file"),
        octet_length("body").cast("long").alias("size_bytes"),
        md5("body").alias("body_md5"),
    )


def find_corpus_problems(objects: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return one row per data quality ``problem`` that could distort a ranking, with its ``affected`` object count.

    ``missing`` is a gap in the page ids, reported under the first missing page's name. ``empty`` and
    ``bad_encoding`` apply to individual pages. ``stray`` is an object under the prefix that is not a page.
    """
    prefixed_objects = objects.filter(
        col("object_name").startswith(normalize_prefix(prefix))
    ).withColumn("page_id", parse_page_id("object_name", prefix))
    problem = (
        when(col("page_id").isNull(), "stray")
        .when(octet_length("body") == 0, "empty")
        .when(~is_valid_utf8(col("body").cast("string")), "bad_encoding")
    )
    object_problems = prefixed_objects.select(
        problem.alias("problem"), "object_name", lit(1).cast("long").alias("affected")
    )

    ids = with_last_non_null(
        prefixed_objects.select("page_id").dropna(),
        [],
        ["page_id"],
        col("page_id"),
        "previous_id",
    )
    gap_start = coalesce(col("previous_id") + 1, lit(0))
    missing = ids.filter(gap_start < col("page_id")).select(
        lit("missing").alias("problem"),
        build_page_name(gap_start, prefix).alias("object_name"),
        (col("page_id") - gap_start).alias("affected"),
    )
    return object_problems.filter(col("problem").isNotNull()).unionByName(missing)
