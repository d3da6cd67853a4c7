"""Deterministic k-means: results depend only on the points and the seed, not on partitioning or task order."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    col,
    from_json,
    lit,
    log,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from linkflow.functions.numbers import draw

Centroids = list[list[float]]

# Lloyd's algorithm converges because each iteration lowers the cost. This limit guards against cycles caused by rounding.
MAX_ITERATIONS = 10_000


def fit_centroids(
    points: DataFrame, k: int, seed: int = 0, n_init: int = 4
) -> Centroids:
    """Fit at most ``k`` centroids to a materialized table with an integer vector ``point`` and a ``weight`` per row.

    Integer sums do not depend on aggregation order. The ``n_init`` runs share each scan of the table, and the one with
    the lowest inertia is returned. Runs are initialized with k-means++ (Arthur and Vassilvitskii, 2007), using hashes
    as random numbers.
    """
    runs: list[Centroids] = [[] for _ in range(n_init)]
    for step in range(k):
        samples = points.agg(
            *(_sample_centroid(run, f"{seed}:{i}:{step}") for i, run in enumerate(runs))
        ).first()
        runs = [
            run + [list(map(float, point))] if point else run
            for run, point in zip(runs, samples)
        ]
    if not runs[0]:
        return []

    weight = col("weight")
    dimensions = range(len(runs[0][0]))
    weighted_sums = array(
        *(F.sum(col("point")[axis].cast("decimal(19)") * weight) for axis in dimensions)
    )
    assignments = posexplode(
        transform("runs", lambda centroids: nearest_centroid(col("point"), centroids))
    )
    for _ in range(MAX_ITERATIONS):
        with_centroids = points.withColumn(
            "runs", from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
        )
        grouped = with_centroids.select(
            "*", assignments.alias("run", "centre")
        ).groupBy("run", "centre")
        updated_runs = [list(run) for run in runs]
        explained_sum_sq = [0.0] * n_init
        for run, cluster, total_weight, sums in sorted(
            grouped.agg(F.sum(weight), weighted_sums).collect()
        ):
            updated_runs[run][cluster] = [int(total) / total_weight for total in sums]
            explained_sum_sq[run] += (
                sum(int(total) ** 2 for total in sums) / total_weight
            )
        if updated_runs == runs:
            return sorted(runs[explained_sum_sq.index(max(explained_sum_sq))])
        runs = updated_runs
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} steps")


def nearest_centroid(point: Column, centroids: Column) -> Column:
    """Return the zero-based index of the nearest centroid. Ties go to the lowest index."""
    distances = _squared_distances(point, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return aggregate(
            zip_with(point, centroid, lambda a, b: a - b),
            lit(0.0),
            lambda acc, d: acc + d * d,
        )

    return transform(centroids, squared_distance)


def _sample_centroid(centroids: Centroids, salt: str) -> Column:
    """Sample a point with probability proportional to its weight times its squared distance to the nearest centroid.

    Each point gets an exponentially distributed key with that rate, and the point with the smallest key is selected.
    """
    point = col("point")
    rate = col("weight") * (
        array_min(_squared_distances(point, lit(centroids))) if centroids else 1
    )
    sample_key = try_divide(-log((draw(2**52, lit(salt), point) + 0.5) / 2**52), rate)
    return F.min(when(rate > 0, struct(sample_key, point)))["point"]
