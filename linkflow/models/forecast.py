"""Hourly request volume forecast based on daily and weekly seasonality.

The forecast for an hour is the baseline for that hour of the day multiplied by a day-of-week factor.
Both are medians, which makes the forecast robust to past spikes. After the first aggregation there is
one row per hour, regardless of traffic volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    median,
    pmod,
    timestamp_seconds,
    try_divide,
)

from linkflow.functions.numbers import floor_div, coalesce_zero
from linkflow.functions.times import period_index
from linkflow.plans.scratch import stage_and_measure

HOURS_PER_DAY = 24


def forecast_traffic(
    requests: DataFrame, days: int = 7, backtest: bool = True
) -> DataFrame:
    """Return ``hour_start`` and the ``actual`` and ``predicted`` request counts per UTC hour for ``days`` full days.

    A backtest holds out the last ``days`` days of data and predicts them from the earlier days. Otherwise the
    forecast covers the days after the last day with traffic, and ``actual`` is 0.
    """
    hourly_counts, bounds = stage_and_measure(
        requests.groupBy(period_index("ts", timedelta(hours=1)).alias("hour")).agg(
            count("*").alias("actual")
        ),
        first=F.min("hour"),
        last=F.max("hour"),
    )
    start = cutoff = end = 0
    if bounds["last"] is not None:
        start = bounds["first"] // HOURS_PER_DAY * HOURS_PER_DAY
        cutoff = (
            bounds["last"] // HOURS_PER_DAY + 1 - (days if backtest else 0)
        ) * HOURS_PER_DAY
        end = cutoff + days * HOURS_PER_DAY

    history = _fill_missing_hours(hourly_counts, start, cutoff)
    baseline = history.groupBy("hour_of_day").agg(median("actual").alias("usual"))
    with_baseline = history.join(baseline, "hour_of_day")
    weekday_factors = with_baseline.groupBy("weekday").agg(
        median(try_divide("actual", "usual")).alias("factor")
    )
    return (
        _fill_missing_hours(hourly_counts, cutoff, end)
        .join(baseline, "hour_of_day", "left")
        .join(weekday_factors, "weekday", "left")
        .select(
            timestamp_seconds(col("hour") * 3600).alias("hour_start"),
            "actual",
            (coalesce_zero("usual") * coalesce("factor", lit(1.0))).alias("predicted"),
        )
    )


def _fill_missing_hours(hourly_counts: DataFrame, start: int, end: int) -> DataFrame:
    """Return one row per hour in ``[start, end)`` with ``hour_of_day`` and ``weekday``, filling missing counts with 0."""
    hours = hourly_counts.sparkSession.range(start, max(start, end)).toDF("hour")
    return hours.join(hourly_counts, "hour", "left").withColumns(
        {
            "actual": coalesce_zero("actual"),
            "hour_of_day": pmod("hour", lit(HOURS_PER_DAY)),
            "weekday": pmod(floor_div(col("hour"), HOURS_PER_DAY), lit(7)),
        }
    )
