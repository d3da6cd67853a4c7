"""Cutting a corpus into shards so that the largest is as small as possible, with built-in expressions only.

Equal texts form an atomic group, and the groups are ordered by the SHA-256 of their text, which also shuffles the
corpus. A shard is a contiguous range of that order. The smallest capacity with which a greedy fill needs no more
than the given shards is found by binary search, and the cuts are placed under that capacity.

The search needs the *boundaries* between groups, as offsets in bytes. They stay distributed: it works on a summary
of a bounded size, which is refined around the cuts until each of them falls on a true boundary.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, sha2, struct, unhex, when

from linkflow.llm.documents import text_bytes, unpack
from linkflow.plans.ordered import with_running_total
from linkflow.plans.scratch import scratch_scope, stage, stage_and_measure
from linkflow.sources.parquet import WRITE_OPTIONS

# The summary starts with up to 2**FIRST_BITS cells. A cell that a cut falls into is split into 2**SPLIT_BITS,
# and so are NEIGHBOURS cells on either side, since the cut may move there next.
FIRST_BITS = 12
SPLIT_BITS = 6
NEIGHBOURS = 8


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one separator), ``group`` (the hash of the text) and ``shard``, from 0.

    No contiguous partition has a smaller largest shard. Among those as good, the cuts are the nearest to equal
    shares, so that one huge group does not leave the last shards empty. Only hashes and sizes are shuffled.
    Null texts are grouped with empty ones, and repeated rows each count. Too few groups leave some shards empty.
    """
    if n_shards < 1:
        raise ValueError(f"need at least one shard, got {n_shards}")
    sized = docs.withColumns(
        {
            "size": length(text_bytes()).cast("long") + 1,
            "group": unhex(sha2(text_bytes(), 256)),
        }
    )
    with scratch_scope(docs.sparkSession):
        groups = stage(sized.groupBy("group").agg(F.sum("size").alias("size")))
        placed = with_running_total(groups, [], ["group"], col("size"), "start")
        ends, measured = stage_and_measure(
            placed.select("group", (col("start") + col("size")).alias("end")),
            total=F.max("end"),
        )
        cuts = find_minimax_cuts(ends, measured["total"] or 0, n_shards)
        last_groups = dict(
            ends.filter(col("end").isin(cuts)).select("end", "group").collect()
        )
    return sized.withColumn(
        "shard", _count_below(col("group"), [last_groups.get(cut, b"") for cut in cuts])
    )


def assign_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``, the place of a row in its shard from 0, by group and id. All columns given are shuffled."""
    rows = sharded.select(struct("*").alias("row"), "shard", "group", "doc_id")
    return unpack(
        with_running_total(rows, ["shard"], ["group", "doc_id"], lit(1), "slot").select(
            "row", "slot"
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder ``shard=N`` per shard. Many tasks share a shard, and its files by name are in slot order."""
    order = ["shard", "group", "doc_id"]
    ordered = sharded.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.options(**WRITE_OPTIONS).partitionBy("shard").parquet(path)


def find_minimax_cuts(boundaries: DataFrame, total: int, n_shards: int) -> list[int]:
    """The offsets at which all shards but the last end. Each is 0 or an ``end`` of ``boundaries``."""
    top = max(total.bit_length(), FIRST_BITS)
    cells = [
        _BoundaryBucket(0, 0, 0),
        *_split_buckets(boundaries, {_BoundaryBucket(0, total, top)}, FIRST_BITS),
    ]
    while True:
        summary = _BoundaryHistogram(cells)
        cuts = summary.balanced_cuts(summary.smallest_capacity(n_shards), n_shards)
        # The summary allows more cuts than there are, so if it chose only true ones, nothing better exists.
        vague = {cell for cut in cuts for cell in summary.cells_to_split(cut)}
        if not vague:
            return cuts
        cells = sorted({*cells, *_split_buckets(boundaries, vague, SPLIT_BITS)} - vague)


class _BoundaryBucket(NamedTuple):
    """The ``first`` and ``last`` of the boundaries that agree in all but their lowest ``bits``."""

    first: int
    last: int
    bits: int


class _BoundaryHistogram:
    """Sorted cells, read as if a cut could be made anywhere between the first and last boundary of each."""

    def __init__(self, cells: list[_BoundaryBucket]):
        self._cells, self._total = cells, cells[-1].last
        self._firsts = [cell.first for cell in cells]
        self._lasts = [cell.last for cell in cells]

    def smallest_capacity(self, n_shards: int) -> int:
        def suffices(capacity: int) -> bool:
            return (
                reduce(
                    lambda filled, _: self._floor(filled + capacity), range(n_shards), 0
                )
                == self._total
            )

        return bisect.bisect_left(range(self._total + 1), True, key=suffices)

    def balanced_cuts(self, capacity: int, n_shards: int) -> list[int]:
        """Each cut lies between those of a greedy fill from the end and of one from the cut before it."""
        earliest = [self._total]
        for _ in range(n_shards - 1):
            earliest.append(self._ceiling(earliest[-1] - capacity))
        cuts = [0]
        for later in range(n_shards - 1, 0, -1):
            fair = cuts[-1] + (self._total - cuts[-1] + later) // (later + 1)
            below = self._floor(fair)
            above = self._ceiling(fair)
            nearest = (
                below if below > cuts[-1] and fair - below <= above - fair else above
            )
            cuts.append(
                min(max(nearest, earliest[later]), self._floor(cuts[-1] + capacity))
            )
        return cuts[1:]

    def cells_to_split(self, cut: int) -> list[_BoundaryBucket]:
        at = bisect.bisect_right(self._firsts, cut) - 1
        if cut in self._cells[at][:2]:
            return []
        return [
            cell
            for cell in self._cells[max(0, at - NEIGHBOURS) : at + NEIGHBOURS + 1]
            if cell.first < cell.last
        ]

    def _floor(self, offset: int) -> int:
        return min(offset, self._lasts[bisect.bisect_right(self._firsts, offset) - 1])

    def _ceiling(self, offset: int) -> int:
        return max(offset, self._firsts[bisect.bisect_left(self._lasts, offset)])


def _split_buckets(
    boundaries: DataFrame, cells: set[_BoundaryBucket], step: int
) -> list[_BoundaryBucket]:
    """The cells, at most ``2**step`` for each given one, that hold the same boundaries."""
    numbers = defaultdict(list)
    for cell in cells:
        numbers[cell.bits].append(str(cell.first >> cell.bits))
    choices = (
        f"WHEN shiftright(`end`, {bits}) IN ({', '.join(listed)}) THEN {max(0, bits - step)}"
        for bits, listed in numbers.items()
    )
    inside = boundaries.withColumn(
        "bits", expr(f"CASE {' '.join(choices)} END")
    ).filter("bits IS NOT NULL")
    finer = inside.groupBy("bits", expr("shiftright(`end`, bits)")).agg(
        F.min("end"), F.max("end")
    )
    return sorted(
        _BoundaryBucket(first, last, bits) for bits, _, first, last in finer.collect()
    )


def _count_below(value: Column, limits: list[bytes], skipped: int = 0) -> Column:
    """How many of the sorted ``limits`` are below ``value``, as a tree of comparisons."""
    if not limits:
        return lit(skipped)
    middle = len(limits) // 2
    lower = _count_below(value, limits[:middle], skipped)
    upper = _count_below(value, limits[middle + 1 :], skipped + middle + 1)
    return when(value <= lit(limits[middle]), lower).otherwise(upper)
