"""An exact Hamming join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1, such that they sum to radius - m + 1.
Any two fingerprints within the radius are then within the threshold in at least one partition. This holds for every
such allocation, so each fingerprint uses the one that minimises its expected candidate count: -1 (no probe) for
partitions where its bits form a hot value, and higher thresholds elsewhere.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from linkflow.llm.arrays import (
    lengths_to_offsets,
    expand_segment_indices,
    mix64,
    iter_bounded_slices,
)
from linkflow.llm.components import EDGE_SCHEMA, Edges, contract_edges
from linkflow.llm.tasks import Batches, Columns, map_batches, sum_over_batches
from linkflow.plans.scratch import stage
from linkflow.plans.skew import SALT_COLUMN, HotKeys

FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms of a partition's slices, which are assumed independent.
SLICE_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 40
PAIR_BATCH_SIZE = 1_000_000


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, n_partitions: int | None = None
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``radius``.

    Nodes are the distinct ``fingerprint`` values. Every candidate pair is verified, and each task emits only a
    spanning forest of its pairs. Hot buckets are salted across tasks. ``n_partitions`` is the number of bit
    partitions; it defaults to the lowest-cost choice and does not affect the result.
    """
    index = fingerprints.sparkSession.sparkContext.broadcast(
        HammingIndex.fit(fingerprints, radius, n_partitions)
    )

    def generate_entries(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from index.value.entries(batch["fingerprint"].to_numpy())

    entries = stage(
        map_batches(
            fingerprints,
            generate_entries,
            "bucket long, fingerprint long, is_stored boolean",
        )
    )
    stored = entries.filter("is_stored")
    probes = entries.filter("not is_stored")
    hot_keys = HotKeys.find(stored, ["bucket"])
    if hot_keys is not None:
        salted = hot_keys.scatter(stored, ["fingerprint"]).unionByName(
            hot_keys.replicate(probes)
        )
        entries = salted.withColumn("bucket", xxhash64("bucket", SALT_COLUMN)).drop(
            SALT_COLUMN
        )
    sorted_entries = entries.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint", "is_stored"
    )
    return map_batches(
        sorted_entries,
        lambda batches: contract_edges(_iter_verified_pairs(batches, radius)),
        EDGE_SCHEMA,
    )


@dataclass(frozen=True)
class HammingIndex:
    """Each partition's bit positions and, per slice, the fraction of fingerprints indexed by (distance, value)."""

    radius: int
    count: int
    partitions: list[list[int]]
    shells: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls, fingerprints: DataFrame, radius: int, n_partitions: int | None = None
    ) -> HammingIndex:
        """Compute statistics over all fingerprints. The statistics have a fixed size, regardless of row count."""

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            bits = np.column_stack(
                [unpack_bits(batch["fingerprint"].to_numpy()), np.ones(len(batch))]
            )
            return bits.T @ bits

        gram_matrix = sum_over_batches(
            fingerprints, compute_moments, (FINGERPRINT_BITS + 1) ** 2
        ).reshape(FINGERPRINT_BITS + 1, -1)
        count = int(gram_matrix[-1, -1])
        moments = gram_matrix / max(count, 1)
        covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        partitions = group_correlated_bits(
            covariance, n_partitions or choose_partition_count(count, radius)
        )

        slices = [
            bits for partition in partitions for bits in _slice_partition(partition)
        ]
        offsets = lengths_to_offsets([2 ** len(bits) for bits in slices])

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = unpack_bits(batch["fingerprint"].to_numpy())
            bin_indices = [
                start + _value(bits, positions)
                for start, positions in zip(offsets, slices)
            ]
            return np.bincount(np.concatenate(bin_indices), minlength=offsets[-1])

        histograms = iter(
            np.split(
                sum_over_batches(fingerprints, compute_histograms, offsets[-1])
                / max(count, 1),
                offsets[1:-1],
            )
        )
        shells = [
            [
                _mass_by_hamming_distance(next(histograms), radius)
                for _ in _slice_partition(partition)
            ]
            for partition in partitions
        ]
        return cls(radius, count, partitions, shells)

    def estimated_candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the candidate count within each threshold, with shape (partition, threshold, fingerprint)."""
        bits = unpack_bits(fingerprints)
        distances = range(self.radius + 1)
        estimates = []
        for partition, shells in zip(self.partitions, self.shells):
            pmf, *other_pmfs = (
                shell[:, _value(bits, positions)]
                for shell, positions in zip(shells, _slice_partition(partition))
            )
            for other_pmf in other_pmfs:
                pmf = [
                    sum(pmf[k] * other_pmf[distance - k] for k in range(distance + 1))
                    for distance in distances
                ]
            estimates.append(self.count * np.cumsum(pmf, axis=0, dtype=float))
        return np.array(estimates)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, with shape (partition, fingerprint)."""
        probe_counts = np.array(
            [
                _hamming_ball_sizes(len(partition), self.radius)
                for partition in self.partitions
            ]
        )
        return allocate_thresholds(
            PROBE_COST * probe_counts[..., None]
            + self.estimated_candidates(fingerprints)
        )[0]

    def entries(self, fingerprints: np.ndarray) -> Iterator[Columns]:
        """For each fingerprint, yield one stored entry per partition and one probe entry per probed bucket."""

        def build_entries(
            partition_id: int,
            members: np.ndarray,
            flip_masks: np.ndarray,
            is_stored: bool,
        ) -> Columns:
            mask = np.uint64(sum(1 << bit for bit in self.partitions[partition_id]))
            buckets = (
                mix64((members.view(np.uint64)[:, None] & mask) ^ flip_masks)
                .view(np.int64)
                .ravel()
                + partition_id
            )
            members = np.repeat(members, len(flip_masks))
            return {
                "bucket": buckets,
                "fingerprint": members,
                "is_stored": np.full(len(buckets), is_stored),
            }

        for partition_id, thresholds in enumerate(self.thresholds(fingerprints)):
            yield build_entries(
                partition_id, fingerprints, np.zeros(1, np.uint64), True
            )
            for threshold in np.unique(thresholds[thresholds >= 0]):
                flip_masks, members = (
                    _bit_flip_masks(self.partitions[partition_id], threshold),
                    fingerprints[thresholds == threshold],
                )
                for chunk in iter_bounded_slices(
                    np.full(len(members), len(flip_masks)), PAIR_BATCH_SIZE
                ):
                    yield build_entries(partition_id, members[chunk], flip_masks, False)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Return the 64 bits of each value, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def group_correlated_bits(covariance: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group correlated bits into partitions of nearly equal size.

    Each partition starts from the most correlated unassigned bit and repeatedly adds the bit most correlated with
    its members. Correlated bits produce a few hot values, so grouping them lets fingerprints with such a value skip
    probing that one partition.
    """
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddevs, stddevs)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in _partition_widths(n_partitions):
        partition = [
            unassigned.pop(
                int(
                    abs_correlation[np.ix_(unassigned, unassigned)].sum(axis=0).argmax()
                )
            )
        ]
        while len(partition) < width:
            partition.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(partition, unassigned)]
                        .sum(axis=0)
                        .argmax()
                    )
                )
            )
        partitions.append(partition)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid thresholds, with shape (partition, query), and their total cost per query.

    ``costs`` has shape (partition, threshold from 0 to the radius, query). Dynamic programming allocates a budget
    of radius + 1 units: a threshold t uses t + 1 units, and -1 costs nothing.
    """
    n_partitions, budget, n_queries = costs.shape
    costs_by_units = np.concatenate(
        [np.zeros((n_partitions, 1, n_queries)), costs], axis=1
    )
    min_costs, choices = costs_by_units[0], []
    for cost in costs_by_units[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(budget + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_queries, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1, min_costs[-1]


def choose_partition_count(count: int, radius: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Many narrow partitions need fewer probes but have larger buckets, so more fingerprints favour wider partitions.
    """

    def estimate_cost(n_partitions: int) -> float:
        costs = [
            _hamming_ball_sizes(width, radius) * (PROBE_COST + count / 2**width)
            for width in _partition_widths(n_partitions)
        ]
        return (
            n_partitions * PROBE_COST
            + allocate_thresholds(np.array(costs)[..., None])[1][0]
        )

    return min(range(1, min(radius + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def _iter_verified_pairs(batches: Batches, radius: int) -> Iterator[Edges]:
    """Compare each probe with the smaller stored fingerprints in its bucket, which precede it in sort order."""
    buckets = stored = np.empty(0, np.int64)
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        fingerprint = batch["fingerprint"].to_numpy()
        is_stored = batch["is_stored"].to_numpy(zero_copy_only=False)
        probes = fingerprint[~is_stored]
        ends = len(stored) + np.cumsum(is_stored)[~is_stored]
        buckets = np.append(buckets, bucket[is_stored])
        stored = np.append(stored, fingerprint[is_stored])
        starts = np.searchsorted(buckets, bucket[~is_stored])
        for chunk in iter_bounded_slices(ends - starts, PAIR_BATCH_SIZE):
            probe_indices, offsets = expand_segment_indices(ends[chunk] - starts[chunk])
            left = probes[chunk][probe_indices]
            right = stored[starts[chunk][probe_indices] + offsets]
            within_radius = np.bitwise_count((left ^ right).view(np.uint64)) <= radius
            yield left[within_radius], right[within_radius]
        last_bucket_start = np.searchsorted(buckets, bucket[-1])
        buckets = buckets[last_bucket_start:]
        stored = stored[last_bucket_start:]


def _partition_widths(n_partitions: int) -> list[int]:
    return [(FINGERPRINT_BITS + i) // n_partitions for i in range(n_partitions)]


def _slice_partition(partition: list[int]) -> list[tuple[int, ...]]:
    return list(itertools.batched(partition, SLICE_BITS))


def _value(bits: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _hamming_ball_sizes(width: int, radius: int) -> np.ndarray:
    return np.cumsum(
        [math.comb(width, distance) for distance in range(radius + 1)], dtype=float
    )


def _bit_flip_masks(bits: list[int], max_flips: int) -> np.ndarray:
    subsets = (
        subset
        for size in range(max_flips + 1)
        for subset in itertools.combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _mass_by_hamming_distance(histogram: np.ndarray, radius: int) -> np.ndarray:
    """Compute the histogram mass at each exact Hamming distance from each value, one bit position at a time."""
    shells = np.zeros((radius + 1, len(histogram)), np.float32)
    values = np.arange(len(histogram))
    shells[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        shells[1:] += shells[:-1, values ^ (1 << bit)]
    return shells
