"""Format, parse and aggregate the server's JSON Lines access log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from linkflow.functions.json_objects import to_json_line, parse_typed_objects
from linkflow.functions.numbers import coalesce_zero
from linkflow.functions.text import coalesce_empty
from linkflow.functions.times import (
    format_iso_timestamp,
    parse_iso_timestamp,
    period_start,
    to_utc_date,
)
from linkflow.operators.requests import OK, OUTCOMES
from linkflow.plans.ordered import top_k_per_group
from linkflow.plans.scratch import stage

TEXT_FIELDS = ("method", "path", "country", "file", "remote_addr", "reason", "object")
RECORD_FIELDS = ("event_type", "ts", *TEXT_FIELDS, "size")


def format_access_log_lines(classified: DataFrame) -> DataFrame:
    """Return one ``log_line`` per request, with ``event_type``, ``ts`` and only the fields logged for its outcome."""
    fields = classified.withColumns(
        {
            "ts": format_iso_timestamp("ts"),
            "path": col("url_path"),
            "remote_addr": col("client_ip"),
            "reason": lit("missing_file_param"),
            "object": col("object_name"),
            "size": col("size_bytes"),
        }
    )
    line_exprs = (
        when(outcome.applies, to_json_line("event_type", "ts", *outcome.log_fields))
        for outcome in OUTCOMES
    )
    return fields.select(coalesce(*line_exprs).alias("log_line"))


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``log_line`` into typed fields, or set ``problem`` to its first validation error.

    The error codes are ``not_json``, ``bad_type``, ``bad_time`` and, for a served request, ``bad_size``.
    """
    parsed, entry = parse_typed_objects(lines, col("log_line"), RECORD_FIELDS)
    typed = parsed.select(
        *lines.columns,
        entry.valid.alias("is_json"),
        *(
            entry.string(name).alias(name)
            for name in ("event_type", "ts", *TEXT_FIELDS)
        ),
        entry.integer("size").alias("size"),
    ).withColumns(
        {"ts": parse_iso_timestamp(col("ts")), "size": when(OK.applies, col("size"))}
    )
    error_code = (
        when(~col("is_json"), "not_json")
        .when(
            ~coalesce_empty("event_type").isin(
                [outcome.event_type for outcome in OUTCOMES]
            ),
            "bad_type",
        )
        .when(col("ts").isNull(), "bad_time")
        .when(OK.applies & (coalesce("size", lit(-1)) < 0), "bad_size")
    )
    is_valid = col("problem").isNull()
    return typed.withColumn("problem", error_code).select(
        *lines.columns,
        "problem",
        *(when(is_valid, col(name)).alias(name) for name in RECORD_FIELDS),
    )


def extract_access_records(
    lines: DataFrame, *fields: str, event_type: str | None = None
) -> DataFrame:
    """Return the deduplicated ``entry_id`` and ``fields`` of valid lines, optionally filtered by ``event_type``.

    Deduplication runs last so that only the required rows and columns are shuffled.
    """
    return extract_access_records_with_duplicates(
        lines, *fields, event_type=event_type
    ).distinct()


def extract_access_records_with_duplicates(
    lines: DataFrame, *fields: str, event_type: str | None = None
) -> DataFrame:
    """Like :func:`extract_access_records`, but without deduplication. Accepts batch or streaming input."""
    predicate = col("event_type").isNotNull()
    if event_type is not None:
        predicate = col("event_type") == event_type
        # Filter before parsing: a matching line must contain either the literal event type or a Unicode escape.
        lines = lines.filter(
            col("log_line").contains(f'"{event_type}"')
            | col("log_line").contains("\\u")
        )
    # The inline generator blocks predicate pushdown, so the filter reuses the parsed fields instead of recomputing them.
    record = struct(predicate.alias("wanted"), *fields)
    records = parse_access_lines(lines).select("entry_id", inline(array(record)))
    return records.filter("wanted").drop("wanted")


def traffic_rollup(records: DataFrame) -> DataFrame:
    """Roll up request counts by outcome and ``bytes_served`` per UTC hour, per day and overall.

    The grand total row is present even if the input is empty.
    """
    event_types = [outcome.event_type for outcome in reversed(OUTCOMES)]
    hourly = records.groupBy(period_start("ts", timedelta(hours=1)).alias("hour")).agg(
        count("*").alias("requests"),
        *(count_if(col("event_type") == name).alias(name) for name in event_types),
        F.sum("size").alias("bytes_served"),
    )
    hour = format_iso_timestamp("hour").substr(1, 13)
    day = format_iso_timestamp("hour").substr(1, 10)
    all_time = lit("all")
    periods = create_map(lit("hour"), hour, lit("day"), day, all_time, all_time)
    total_row = (
        records.sparkSession.range(1, numPartitions=1)
        .select(all_time, all_time)
        .toDF("level", "period")
    )
    return (
        hourly.select("*", explode(periods).alias("level", "period"))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("level", "period")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("requests", *event_types, "bytes_served")
            )
        )
    )


def top_files_daily(served: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most served files per UTC day, with ``hits``, ``bytes_served`` and ``share`` of the day's hits."""
    per_file = stage(
        served.filter(col("file").isNotNull())
        .groupBy(to_utc_date("ts").alias("day"), "file")
        .agg(count("*").alias("hits"), F.sum("size").alias("bytes_served"))
    )
    per_day = per_file.groupBy("day").agg(F.sum("hits").alias("day_hits"))
    return (
        top_k_per_group(per_file, ["day"], [desc("hits"), "file"], k)
        .join(per_day, "day")
        .select(
            "day",
            "place",
            "file",
            "hits",
            "bytes_served",
            (col("hits") / col("day_hits")).alias("share"),
        )
    )
