"""Skew-resistant operations on ordered groups that never send a large group to a single task.

A window function sends each group to one task, which fails once one client or page accounts for a large share of
a table. Here such groups are range-partitioned into even slices of the sort order. The window runs within each
slice, and one partial aggregate per slice carries the group's state into the following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    last,
    least,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from linkflow.functions.numbers import coalesce_zero
from linkflow.plans.scratch import reusable, stage
from linkflow.plans.sizes import choose_partition_count
from linkflow.plans.skew import HotKeys

RANGE_BLOCK_SIZE = 65_536


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    all_hot: bool = False,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the preceding rows of the same group, 0 for its first row.

    ``order_by`` must be unique within a group. With ``all_hot``, hot key detection is skipped and every group is sliced.
    """
    scanned = _prefix_scan(
        df.withColumn("_value", value),
        keys,
        order_by,
        F.sum,
        of_slice=F.sum("_value"),
        all_hot=all_hot,
    )
    return scanned.select(
        *df.columns,
        (coalesce_zero("_carried") + coalesce_zero("_local")).alias(output_col),
    )


def with_last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    all_hot: bool = False,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` among the preceding rows of the same group, if there is one.

    This is equivalent to ``lag`` when ``value`` is never null, and to an as-of join when only one kind of row has it.
    ``order_by`` must be unique within a group. With ``all_hot``, hot key detection is skipped and every group is sliced.
    """
    scanned = _prefix_scan(
        df.withColumn("_value", value),
        keys,
        order_by,
        in_order=lambda column: last(column, ignorenulls=True),
        of_slice=max_by("_value", when(col("_value").isNotNull(), struct(*order_by))),
        all_hot=all_hot,
    )
    return scanned.select(*df.columns, coalesce("_local", "_carried").alias(output_col))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered from 1 in a ``place`` column.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task shuffles at most
    ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def explode_range(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Repeat each row ``count`` times, numbered from 0 in ``output_col``; large ranges are split across partitions."""
    with_count = df.withColumn("_count", count.cast("long")).filter(col("_count") > 0)
    blocks = with_count.withColumn(
        "_start", explode(sequence(lit(0), col("_count") - 1, lit(RANGE_BLOCK_SIZE)))
    )
    repartitioned = blocks.repartition(
        choose_partition_count(df), *df.columns, "_start"
    )
    block_end = least(col("_start") + RANGE_BLOCK_SIZE, "_count") - 1
    return repartitioned.select(
        *df.columns, explode(sequence("_start", block_end)).alias(output_col)
    )


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    in_order: Callable[[str], Column],
    of_slice: Column,
    all_hot: bool = False,
) -> DataFrame:
    """Aggregate ``_value`` over the preceding rows in each slice (``_local``) and over preceding slices (``_carried``)."""

    def aggregate_preceding(
        column: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        return in_order(column).over(
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def scan_unsliced(groups: DataFrame) -> DataFrame:
        return groups.withColumns(
            {
                "_local": aggregate_preceding("_value", keys, order_by),
                "_carried": lit(None),
            }
        )

    if all_hot or not keys:
        return _prefix_scan_in_slices(df, keys, order_by, aggregate_preceding, of_slice)
    df = reusable(df)
    hot_keys = HotKeys.find(df, keys)
    if hot_keys is None:
        return scan_unsliced(df)
    sliced = _prefix_scan_in_slices(
        df.filter(hot_keys.pieces > 1), keys, order_by, aggregate_preceding, of_slice
    )
    return sliced.unionByName(scan_unsliced(df.filter(hot_keys.pieces == 1)))


def _prefix_scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregate_preceding: Callable[..., Column],
    of_slice: Column,
) -> DataFrame:
    # Range boundaries are resampled on each evaluation, so the slice ids are materialized before being used twice.
    range_partitioned = df.repartitionByRange(
        choose_partition_count(df), *keys, *order_by
    )
    sliced = stage(range_partitioned.withColumn("_slice", spark_partition_id()))
    local_scan = sliced.withColumn(
        "_local", aggregate_preceding("_value", [*keys, "_slice"], order_by)
    )

    # A group has one row per slice here, and each boundary splits at most one group, so fewer values than slices are carried.
    carried = (
        sliced.groupBy(*keys, "_slice")
        .agg(of_slice.alias("_folded"))
        .withColumn("_carried", aggregate_preceding("_folded", keys, ["_slice"]))
        .filter(col("_carried").isNotNull())
        .select(struct(*keys, "_slice").alias("_piece"), "_carried")
    )
    joined = local_scan.join(
        broadcast(carried), struct(*keys, "_slice") == col("_piece"), "left"
    )
    return joined.drop("_slice", "_piece")
