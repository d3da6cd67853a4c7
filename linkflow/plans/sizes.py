"""Size checks for choosing between a standard plan and a skew-aware one."""

from __future__ import annotations

import math
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from linkflow.functions.numbers import coalesce_zero
from linkflow.sources.locations import StoragePath

SMALL_INPUT_SETTING = "spark.linkflow.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 8 * 1024 * 1024
MAX_SMALL_INPUT_ROWS = 1_000_000

# Maximum uncompressed in-memory size of a broadcast table.
MAX_BROADCAST_BYTES = 100 * 1024 * 1024

# Parquet footers are read sequentially, so a Spark job is faster above this many files.
MAX_FOOTERS = 8

_SLOT_BYTES = 8
_FIXED_WIDTH_TYPES = (
    IntegralType,
    FloatType,
    DoubleType,
    BooleanType,
    DateType,
    TimestampType,
)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, as a single process with no remote executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of the inputs to ``df``. The result is very large if any size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(leaves.apply(index)) for index in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the input to ``df`` is small enough that key skew cannot overload a task."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    max_bytes = int(spark.conf.get(SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)))
    if input_bytes > max_bytes:
        return False
    # Rows with the same key compress very well, so also check the row count for all but the smallest inputs.
    files = (
        [file for file in df.inputFiles() if file.endswith(".parquet")]
        if input_bytes > max_bytes // 8
        else []
    )
    return _count_rows_from_footers(spark, files) <= MAX_SMALL_INPUT_ROWS


def choose_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count for shuffles that AQE must not coalesce."""
    max_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        min(max_partitions, df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else max_partitions
    )


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated compressed size of ``df`` is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def fits_in_memory(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough in memory to broadcast.

    On-disk size is unreliable because repeated values compress so well. Stored fixed-width rows are counted
    from Parquet footers where possible; otherwise a Spark job measures the size.
    """
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in df.schema):
        if (
            _row_count_upper_bound(df) * _SLOT_BYTES * (len(df.schema) + 1)
            <= MAX_BROADCAST_BYTES
        ):
            return True
    return df.agg(total_bytes(df)).collect()[0][0] <= MAX_BROADCAST_BYTES


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate expression for the uncompressed in-memory size of rows with the schema of ``df``."""
    column_sizes = (
        _value_bytes(col(f"`{field.name}`"), field.dataType) for field in df.schema
    )
    return coalesce_zero(F.sum(sum(column_sizes, lit(_SLOT_BYTES))))


def _row_count_upper_bound(df: DataFrame) -> float:
    """Return the footer row count if ``df`` only projects and filters a few Parquet files, otherwise infinity."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if (
        plan.nodeName() != "LogicalRelation"
        or str(plan.relation()).lower() != "parquet"
    ):
        return math.inf
    files = df.inputFiles()
    return (
        _count_rows_from_footers(df.sparkSession, files)
        if len(files) <= MAX_FOOTERS
        else math.inf
    )


def _count_rows_from_footers(spark: SparkSession, files: list[str]) -> int:
    return sum(StoragePath(spark, unquote(file)).parquet_rows() for file in files)


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + coalesce_zero(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, (MapType, VariantType)):
        return _value_bytes(value.cast("string"), StringType())
    return slot_bytes


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
