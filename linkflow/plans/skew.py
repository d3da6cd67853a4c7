"""Skew-aware equi-joins and deduplication.

Adaptive query execution (AQE) cannot split a skewed join when one side is aggregated or cached, or when the
next operator reuses the join's partitioning. Salting the hot keys works for all of these plan shapes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from linkflow.functions.numbers import draw
from linkflow.plans.sizes import (
    fits_in_memory,
    is_small,
    is_below_broadcast_threshold,
    get_shuffle_partitions,
)

SALT_COLUMN = "_salt"

# Fraction of rows sampled to estimate key frequencies. The estimate affects only partitioning, not join results.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 4

# Maximum number of 64-bit words in a Bloom filter, one per row (about 50 MB as a broadcast table).
BLOOM_FILTER_WORDS = 2**21


@dataclass(frozen=True)
class HotKeys:
    """Keys that would overload a shuffle partition. ``pieces`` evaluates to the number of salt buckets per key."""

    pieces: Column

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys with :meth:`measure`, or return None if the input is too small for skew to matter."""
        return None if is_small(df) else cls.measure(df, keys)

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Sample ``df`` for keys with more rows than half an average partition, returning None if there are none.

        There are at most twice as many hot keys as shuffle partitions, and only their hashes are collected.
        """
        key_hash = xxhash64(
            *(col(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        sample_df = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
        counts = sample_df.groupBy(key_hash.alias("key")).count()
        threshold = counts.agg(F.sum("count")).scalar() / (
            2 * get_shuffle_partitions(df.sparkSession)
        )
        hot_df = counts.withColumn("half_share", threshold).filter(
            f"count > greatest(half_share, {MIN_SAMPLE_HITS})"
        )

        # Round bucket counts up to powers of two so that any number of hot keys needs only a few set lookups.
        hashes_by_bucket_count = defaultdict(list)
        for key, count, threshold_rows in hot_df.collect():
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(2 * count / threshold_rows))
            ].append(key)
        cases = [
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in hashes_by_bucket_count.items()
        ]
        return cls(coalesce(*cases, lit(1)).cast("long")) if cases else None

    def scatter(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each row a deterministic salt that is stable across task retries."""
        return df.withColumn(SALT_COLUMN, draw(self.pieces, *spread_by))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self.pieces - 1))
        )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per join key.

    The lookup table is broadcast if it passes the size checks. Otherwise hot keys are salted using the
    ``spread_by`` columns, which must vary within each key. If given, ``keys_like`` is sampled for hot keys
    instead of ``df``; it should be cheaper to read and have a similar key distribution.

    Pass an empty ``spread_by`` to skip hot key detection when the keys of ``df`` are nearly unique.
    Pass None when rows may be exact duplicates, which salting cannot distribute. Hot keys are then joined without
    a shuffle by broadcasting only their lookup rows. List the join key that is cheapest to read first.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"a lookup keeps or drops rows of its left side; got a {how!r} join"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if is_below_broadcast_threshold(lookup_df):
        if fits_in_memory(lookup_df):
            return df.join(broadcast(lookup_df), keys, how)
        lookup_df = lookup_df.hint("merge")
    key_source_df = df if keys_like is None else keys_like
    # A composite key can be hot only if its first column is hot.
    may_be_skewed = (
        spread_by
        if spread_by is not None
        else len(keys) == 1 or HotKeys.find(key_source_df, keys[:1])
    )
    hot_keys = HotKeys.find(key_source_df, keys) if may_be_skewed else None
    if hot_keys is None:
        return df.join(lookup_df, keys, how)
    if spread_by is None:
        hot_lookup = lookup_df.filter(hot_keys.pieces > 1)
        hot_joined = df.filter(hot_keys.pieces > 1).join(
            broadcast(hot_lookup) if fits_in_memory(hot_lookup) else hot_lookup,
            keys,
            how,
        )
        return (
            df.filter(hot_keys.pieces == 1).join(lookup_df, keys, how).union(hot_joined)
        )
    return (
        hot_keys.scatter(df, spread_by)
        .join(hot_keys.replicate(lookup_df), [*keys, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def prefilter(df: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Keep rows that may match ``keys_df`` on its columns, using a Bloom filter to avoid shuffling ``df``.

    Use this before a join that would shuffle large rows only to drop them. The key hashes are broadcast as a
    bitmap of bounded size. The false positive rate is under 1% per million keys.
    With ``how="anti"``, return the remaining rows, which are guaranteed to have no match.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(BLOOM_FILTER_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return df.join(
        broadcast(bitmap),
        (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) != 0),
        how,
    )


def with_group_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-group ``aggregates`` to each row, grouping by ``key``, which must not be null.

    Non-skewed keys use a window with one shuffle. Hot keys are few, so their aggregates are broadcast to avoid
    shuffling their rows; the aggregates must be fixed-size. ``df`` is read several times, so stage it first.
    """
    window_columns = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    hot_keys = HotKeys.measure(df, [key])
    if hot_keys is None:
        return df.withColumns(window_columns)
    hot_df = df.filter(hot_keys.pieces > 1)
    hot_totals = hot_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        df.filter(hot_keys.pieces == 1)
        .withColumns(window_columns)
        .unionByName(hot_df.join(broadcast(hot_totals), key))
    )


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame in which rows with the same integer ID are identical.

    Spark deduplicates map-side for batch queries but not for streams. Each Arrow batch of a stream is therefore
    deduplicated before the shuffle, so a burst of redeliveries does not overload one task. Streaming
    deduplication state is retained indefinitely.
    """
    if not df.isStreaming:
        return df.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])
