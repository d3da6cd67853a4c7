"""Client segmentation and anomaly detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    floor,
    get,
    lit,
    log,
    log10,
    log2,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from linkflow.functions.times import period_index
from linkflow.models.kmeans import fit_centroids, nearest_centroid
from linkflow.operators.requests import (
    FORBIDDEN_COUNTRY,
    NOT_FOUND,
    NOT_IMPLEMENTED,
    client_ip_or_null,
)
from linkflow.plans.scratch import stage, stage_and_measure

OUTCOME_SHARES = {
    "missing_share": NOT_FOUND,
    "denied_share": FORBIDDEN_COUNTRY,
    "unsupported_share": NOT_IMPLEMENTED,
}

# Features are quantized to integers for clustering, with this many units per standard deviation.
UNITS_PER_STDDEV = 2**30

# Features are binned on a log2 scale, which gives at most a few hundred bins per feature.
BINS_PER_DOUBLING = 4
# Smooth the shares with this many extra normal requests per client, so a single failed request is not an anomaly.
SMOOTHING_PSEUDOCOUNT = 10


def build_client_profiles(classified_df: DataFrame) -> DataFrame:
    """Return each client's ``requests`` count and its shares of not-found, denied and unsupported requests."""
    shares = (
        (count_if(outcome.applies) / count("*")).alias(name)
        for name, outcome in OUTCOME_SHARES.items()
    )
    by_client = classified_df.filter(client_ip_or_null().isNotNull()).groupBy(
        "client_ip"
    )
    return by_client.agg(count("*").alias("requests"), *shares)


def segment_clients(
    classified_df: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return client profiles with a ``segment`` assigned by k-means on standardized log request count and shares.

    Many clients have the same profile, so the model is fitted to the distinct profiles, weighted by count.
    The result is deterministic for a given input and ``seed``.
    """
    columns = ["requests", *OUTCOME_SHARES]
    features = dict(zip(columns, [log("requests"), *map(F.col, OUTCOME_SHARES)]))
    profiles_df, moments = stage_and_measure(
        build_client_profiles(classified_df),
        **{
            name: struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for name, col in features.items()
        },
    )
    scaled_features = (
        UNITS_PER_STDDEV * _standardize(col, *moments[name])
        for name, col in features.items()
    )
    point = array(*map(floor, scaled_features))
    weighted_points_df = stage(
        profiles_df.groupBy(point.alias("point")).agg(count("*").alias("weight"))
    )
    centroids = lit(fit_centroids(weighted_points_df, num_segments, seed)).cast(
        "array<array<double>>"
    )
    return profiles_df.withColumn("segment", nearest_centroid(point, centroids))


def score_client_anomalies(classified_df: DataFrame) -> DataFrame:
    """Return each client's features, an ``anomaly_score``, and the top contributing feature as ``main_reason``.

    The baseline is each feature's empirical distribution over all clients. A feature scores ``-log10`` of its
    upper-tail probability (the share of clients with an equal or higher value), and the scores are summed (Li, Zhao,
    Hu, Botta, Ionescu and Chen, 2022). A score of 0 is normal, and being in the top 0.1% for one feature adds 3.
    """
    features_df, metrics = stage_and_measure(
        _build_client_features(classified_df), clients=count("*")
    )
    requests = F.col("requests")

    def smoothed_percent(name: str) -> Column:
        return 100 * F.col(name) * requests / (requests + SMOOTHING_PSEUDOCOUNT)

    features = {name: F.col(name) for name in ("requests", "peak_per_minute")}
    features.update(
        {name: smoothed_percent(name) for name in (*OUTCOME_SHARES, "repeat_share")}
    )
    bins = {
        name: floor(BINS_PER_DOUBLING * log2(1 + col)).cast("int")
        for name, col in features.items()
    }

    feature_bins_df = features_df.select(
        posexplode(array(*bins.values())).alias("trait", "step")
    )
    histogram_df = feature_bins_df.groupBy("trait", "step").count()
    tail_count = F.sum("count").over(Window.partitionBy("trait").orderBy(desc("step")))
    bin_scores = histogram_df.select(
        "trait", "step", log10(metrics["clients"] / tail_count).alias("surprise")
    ).collect()

    def lookup_score(feature_index: int, bin_col: Column) -> Column:
        score_by_bin = {
            row.step: row.surprise for row in bin_scores if row.trait == feature_index
        }
        return get(
            lit(
                [
                    score_by_bin.get(i, 0.0)
                    for i in range(max(score_by_bin, default=0) + 1)
                ]
            ),
            bin_col,
        )

    scored_df = features_df.withColumn(
        "surprises", array(*(lookup_score(*item) for item in enumerate(bins.values())))
    )
    max_score = array_max("surprises")
    reason = element_at(
        lit(list(bins)), array_position("surprises", max_score).cast("int")
    )
    score = aggregate("surprises", lit(0.0), lambda acc, x: acc + x)
    return scored_df.withColumns(
        {"anomaly_score": score, "main_reason": when(max_score > 0, reason)}
    ).drop("surprises")


def _standardize(col: Column, mean: float, stddev: float, has_variance: bool) -> Column:
    # Round the moments to keep the model deterministic: their last digits depend on task completion order.
    return (
        (col - float(f"{mean:.10g}")) / float(f"{stddev:.10g}")
        if has_variance
        else lit(0.0)
    )


def _build_client_features(classified_df: DataFrame) -> DataFrame:
    """Return client profiles with peak requests per minute and the share of repeat requests for the same file."""
    minute = period_index("ts", timedelta(minutes=1)).alias("minute")
    requests_df = stage(classified_df.select("client_ip", minute, "file", "event_type"))
    minute_counts_df = requests_df.groupBy("client_ip", "minute").count()
    peaks_df = minute_counts_df.groupBy("client_ip").agg(
        F.max("count").alias("peak_per_minute")
    )
    repeats_df = requests_df.groupBy("client_ip").agg(
        (1 - count_distinct("file") / count("*")).alias("repeat_share")
    )
    return (
        build_client_profiles(requests_df)
        .join(repeats_df, "client_ip")
        .join(peaks_df, "client_ip")
    )
