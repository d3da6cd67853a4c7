"""Lloyd's k-means in integer arithmetic, with the dimensions sharded across tasks.

The vectors are split once into *tiles*: a block of rows by one *shard* of the columns. Each task holds tiles from a
single shard and receives only that slice of the centroids. Squared distance is additive across shards, so the partial
distances of a block are summed by key and the cluster assignments are sent back to its tiles. Each shard then updates
its own centroid slice. The arithmetic is exact, so the result is independent of partitioning, sharding and sum order.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    when,
)

from linkflow.functions.numbers import coalesce_zero
from linkflow.llm.tasks import Batches, Columns, map_batches
from linkflow.plans.scratch import release_staged, stage
from linkflow.plans.sizes import choose_partition_count

MAX_COMPONENT = 2**62
MAX_DISTANCE = 2**63 - 1

TileKey = tuple[int, int]


@dataclass(frozen=True)
class KMeansSettings:
    """Settings for fitting ``clusters`` centroids in ``rounds`` iterations to vectors of length ``dimensions``.

    ``scale`` is the quantization factor, and ``seed`` selects the initial centroids. ``shards`` and ``block_rows``
    control the tile shape and do not affect the result.
    """

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1
    shards: int = 4
    block_rows: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.block_rows) < 1
            or self.rounds < 0
            or not 1 <= self.shards <= self.dimensions
        ):
            raise ValueError(
                "need a cluster, a row per block, and from one shard to one per dimension"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """The output of k-means clustering.

    ``assignments`` has one row per vector: ``vec_id``, ``cluster`` and squared ``distance``.
    ``clusters`` has one row per ``cluster``: ``centroid``, ``size`` and ``inertia`` (the sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> ClusteringResult:
    """Run k-means on (``vec_id``, ``embedding``) rows, quantizing each component to floor(``scale`` * component).

    The initial centroids are the vectors with the lowest SHA-256 of ``SEED:VEC_ID``, in hash order. Each vector is
    assigned to the nearest centroid, with ties going to the lowest cluster index. Each centroid is updated to the
    floor of its cluster's mean, or left unchanged if the cluster is empty. A final assignment follows the last round.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate rows
    are each counted and returned. During initialization, duplicate ids are ordered by embedding and null ids sort
    last. With fewer vectors than clusters there is one cluster per vector, and empty input gives empty tables.
    Components are clipped to +/-2**62, and a distance or sum that overflows 64 bits is null. Other columns are ignored.
    """
    spark = vectors.sparkSession
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = typed_df.filter((size("embedding") == settings.dimensions) & is_finite)

    blocks = stage(_build_vector_blocks(valid_df, settings))
    shards = _ShardedTiles(blocks, settings)
    centroids = _init_centroids(valid_df, settings)
    for _ in range(settings.rounds if len(centroids) else 0):
        centroids = shards.moved(centroids)

    nearest_rdd = shards.nearest(shards.sliced(centroids)).map(
        lambda kv: (kv[0], *_assignments_to_lists(*kv[1]))
    )
    schema = "block long, cluster array<int>, distance array<long>"
    block_assignments = spark.createDataFrame(nearest_rdd, schema, verifySchema=False)
    with_ids = block_assignments.join(
        blocks.select("block", "vec_id").hint("merge"), "block"
    )
    assignments = stage(
        with_ids.select(inline(arrays_zip("vec_id", "cluster", "distance")))
    )
    release_staged(blocks)
    return ClusteringResult(assignments, _summarize_clusters(centroids, assignments))


def checked_sum(column: str) -> Column:
    """Sum a column of 64-bit integers, returning null if the sum overflows or any input is null (already overflowed)."""
    total = F.sum(col(column).cast("decimal(38)")).try_cast("long")
    return when(count(column) == count("*"), total)


class _ShardedTiles:
    """Tiles keyed by (block, shard), shuffled once so that each partition holds a single shard."""

    def __init__(self, blocks: DataFrame, settings: KMeansSettings):
        self._context = blocks.sparkSession.sparkContext
        self._n_shards = settings.shards
        self._tasks_per_shard = math.ceil(
            choose_partition_count(blocks) / settings.shards
        )

        def partition_func(key: TileKey) -> int:
            return hash(key[:1]) * settings.shards + key[1]

        self._placement = self._tasks_per_shard * settings.shards, partition_func
        serialized_tiles = blocks.select(
            "block", posexplode("tiles").alias("shard", "tile")
        ).rdd
        tiles = serialized_tiles.map(
            lambda row: ((row.block, row.shard), np.load(io.BytesIO(row.tile)))
        )
        self._tiles = tiles.partitionBy(*self._placement)

    def sliced(self, centroids: np.ndarray) -> list[Broadcast]:
        """Broadcast one centroid slice per shard, so that an executor fetches only the slices its tasks need."""
        return [
            self._context.broadcast(part)
            for part in np.array_split(centroids, self._n_shards, axis=1)
        ]

    def nearest(self, slices: list[Broadcast]) -> RDD:
        """Return each vector's nearest centroid and squared distance to it, keyed by block."""

        def compute_partial_distances(
            kv: tuple[TileKey, np.ndarray],
        ) -> tuple[int, np.ndarray]:
            (block, shard), tile = kv
            points, centroids = (
                _upcast_for_distances(values, len(slices))
                for values in (tile, slices[shard].value)
            )
            squared_norms = (points * points).sum(axis=1)[:, None] + (
                centroids * centroids
            ).sum(axis=1)
            return block, _downcast_for_shuffle(
                squared_norms - 2 * points.dot(centroids.T)
            )

        def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return _downcast_for_shuffle(
                np.add(left, right, dtype=np.result_type(left, right, np.int64))
            )

        distances = self._tiles.map(compute_partial_distances).reduceByKey(
            add, self._tasks_per_shard, lambda block: hash((block,))
        )
        return distances.mapValues(
            lambda summed: (
                _downcast_for_shuffle(summed.argmin(axis=1)),
                summed.min(axis=1),
            )
        )

    def moved(self, centroids: np.ndarray) -> np.ndarray:
        """Run one Lloyd iteration and return the updated centroids."""
        slices = self.sliced(centroids)
        n_clusters = len(centroids)

        def replicate_labels(
            kv: tuple[int, tuple[np.ndarray, np.ndarray]],
        ) -> list[tuple[TileKey, np.ndarray]]:
            block, (clusters, _) = kv
            return [((block, shard), clusters) for shard in range(len(slices))]

        def sum_by_cluster(
            kv: tuple[TileKey, Iterable[np.ndarray]],
        ) -> tuple[int, np.ndarray]:
            """Return per-cluster column sums, with the vector count last, as arbitrary-precision Python integers."""
            (_, shard), (clusters, tile) = kv[0], sorted(kv[1], key=np.ndim)
            augmented = np.column_stack(
                [_upcast_for_distances(tile, len(slices)), np.ones(len(tile), np.int64)]
            )
            totals = np.zeros((n_clusters, augmented.shape[1]), augmented.dtype)
            np.add.at(totals, clusters, augmented)
            return shard, totals.astype(object)

        def compute_means(kv: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
            shard, totals = kv
            counts = totals[:, -1:]
            return shard, np.where(
                counts > 0, totals[:, :-1] // np.maximum(counts, 1), slices[shard].value
            )

        labels = (
            self.nearest(slices).flatMap(replicate_labels).partitionBy(*self._placement)
        )
        # Both RDDs are co-partitioned, so grouping them does not shuffle the tiles.
        labelled_tiles = self._tiles.union(labels).groupByKey(*self._placement)
        by_shard = (
            labelled_tiles.map(sum_by_cluster)
            .reduceByKey(np.add, self._n_shards)
            .map(compute_means)
            .collectAsMap()
        )
        return np.hstack([by_shard[shard] for shard in range(self._n_shards)]).astype(
            np.int64
        )


def _quantize(components: np.ndarray, settings: KMeansSettings) -> np.ndarray:
    limit = MAX_COMPONENT / settings.scale
    return (
        np.floor(components.clip(-limit, limit) * settings.scale)
        .astype(np.int64)
        .reshape(-1, settings.dimensions)
    )


def _upcast_for_distances(values: np.ndarray, n_shards: int) -> np.ndarray:
    """Cast to int64 if squared distances cannot overflow it, otherwise to arbitrary-precision Python integers."""
    fits_int64 = (
        int(np.abs(values.astype(np.int64)).max()) ** 2 * values.shape[1] * n_shards
        < 2**61
    )
    return values.astype(np.int64 if fits_int64 else object)


def _downcast_for_shuffle(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed dtype that fits the values, to reduce shuffle size."""
    return (
        values
        if values.dtype == object
        else values.astype(np.min_scalar_type(-int(np.abs(values).max()) - 1))
    )


def _build_vector_blocks(vectors: DataFrame, settings: KMeansSettings) -> DataFrame:
    def serialize_tile(tile: np.ndarray) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, _downcast_for_shuffle(tile))
        return buffer.getvalue()

    def split_into_blocks(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), settings.block_rows):
                block = batch[start : start + settings.block_rows]
                points = _quantize(block["embedding"].flatten().to_numpy(), settings)
                tiles = [
                    serialize_tile(tile)
                    for tile in np.array_split(points, settings.shards, axis=1)
                ]
                yield {
                    "vec_id": pa.ListArray.from_arrays(
                        [0, len(block)], block["vec_id"]
                    ),
                    "tiles": [tiles],
                }

    blocks = map_batches(
        vectors, split_into_blocks, "vec_id array<long>, tiles array<binary>"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _init_centroids(vectors: DataFrame, settings: KMeansSettings) -> np.ndarray:
    sort_key = sha2(concat(lit(f"{settings.seed}:"), col("vec_id").cast("string")), 256)
    sampled_rows = (
        vectors.orderBy(sort_key.asc_nulls_last(), "embedding")
        .limit(settings.clusters)
        .collect()
    )
    return _quantize(
        np.array([row.embedding for row in sampled_rows], np.float64), settings
    )


def _assignments_to_lists(
    clusters: np.ndarray, distances: np.ndarray
) -> tuple[list[int], list[int | None]]:
    return clusters.tolist(), [
        distance if distance <= MAX_DISTANCE else None
        for distance in distances.tolist()
    ]


def _summarize_clusters(centroids: np.ndarray, assignments: DataFrame) -> DataFrame:
    columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())),
    }
    stats = assignments.groupBy("cluster").agg(
        count("*").alias("size"), checked_sum("distance").alias("inertia")
    )
    joined = assignments.sparkSession.createDataFrame(pa.table(columns)).join(
        stats, "cluster", "left"
    )
    inertia = when(col("size").isNull(), 0).otherwise(col("inertia"))
    return stage(
        joined.withColumns({"size": coalesce_zero("size"), "inertia": inertia})
    )
