"""Vectorized counting of word id sequences with a HAT-trie (Askitis and Sinha, 2007).

A *key* is a fixed number of big-endian ids, zero-padded and stored as one NumPy byte string, so keys sort in the
same order as the sequences they encode. A *run* is a sorted array of distinct keys with their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkflow.llm.arrays import lengths_to_offsets, mix64


class SortedRun(NamedTuple):
    keys: np.ndarray
    counts: np.ndarray

    def part(self, indexer: slice | np.ndarray) -> SortedRun:
        return SortedRun(self.keys[indexer], self.counts[indexer])


@dataclass(frozen=True)
class KeyFormat:
    """Binary layout of a key: up to ``words`` positive ids of ``id_bytes`` bytes each."""

    words: int
    id_bytes: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"S{self.words * self.id_bytes}")

    def pack(self, ids: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(ids, f">i{self.id_bytes}").view(self.dtype).ravel()

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(f">i{self.id_bytes}").reshape(-1, self.words)


class HatTrie:
    """A trie that counts keys in hash containers and bursts (splits) any that exceed ``capacity`` keys."""

    def __init__(self, key_format: KeyFormat, capacity: int):
        if capacity < 2:
            raise ValueError("a container must hold at least two keys")
        self._root = _TrieNode(key_format, capacity, depth=0)

    def __len__(self) -> int:
        return len(self._root)

    def add(self, keys: np.ndarray) -> None:
        """Increment the count once for each element of ``keys``."""
        self._root.add(SortedRun(keys, np.ones(len(keys), np.int64)))

    def spill(self, keep: int = 0) -> Iterator[SortedRun]:
        """Evict the largest subtrees, yielding each as a sorted run, until at most ``keep`` keys remain."""
        sizes = np.array([len(child) for child in self._root.children])
        while sizes.sum() > keep:
            largest = int(sizes.argmax())
            sizes[largest] = 0
            yield self._root.take(largest)


def hash_keys(keys: np.ndarray) -> np.ndarray:
    parts = keys.view(np.uint32).reshape(-1, keys.itemsize // 4)
    return mix64(parts @ mix64(np.arange(parts.shape[1])))


def merge_runs(
    runs: Iterable[SortedRun], step: int, most_held: float = math.inf
) -> Iterator[SortedRun]:
    """Merge runs that are ordered by their first key, about ``step`` keys at a time.

    Keys below the next run's first key are final, so the output runs are ordered and do not overlap. The exception
    is when more than ``most_held`` keys would stay buffered: those are flushed too and need another merge pass.
    """
    buffered_runs = []
    buffer_size = 0
    merge_threshold = step
    for run in runs:
        if buffer_size >= merge_threshold:
            merged = _merge_and_sum_runs(buffered_runs)
            n_to_flush = int(np.searchsorted(merged.keys, run.keys[:1])[0])
            if len(merged.keys) - n_to_flush > most_held:
                n_to_flush = len(merged.keys)
            if n_to_flush:
                yield merged.part(slice(n_to_flush))
            buffered_runs = [merged.part(slice(n_to_flush, None))]
            buffer_size = len(merged.keys) - n_to_flush
            merge_threshold = max(step, 2 * buffer_size)
        buffered_runs.append(run)
        buffer_size += len(run.keys)
    if buffer_size:
        yield _merge_and_sum_runs(buffered_runs)


def _concat_runs(runs: Iterable[SortedRun]) -> SortedRun:
    return SortedRun(*map(np.concatenate, zip(*runs)))


def _merge_and_sum_runs(runs: list[SortedRun]) -> SortedRun:
    # NumPy's stable sort detects presorted runs and merges them.
    combined = _concat_runs(runs)
    keys, counts = combined.part(np.argsort(combined.keys, kind="stable"))
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return SortedRun(keys[group_starts], np.add.reduceat(counts, group_starts))


class _HashContainer:
    """A hash table with linear probing. Each slot stores an entry index plus one, or 0 if it is empty."""

    def __init__(self, key_format: KeyFormat, capacity: int):
        self._capacity, self._size = capacity, 0
        self._entries = SortedRun(
            np.empty(2 * capacity, key_format.dtype), np.zeros(2 * capacity, np.int64)
        )
        self._slots = np.zeros(4 * capacity, np.int32)

    def __len__(self) -> int:
        return self._size

    def add(self, batch: SortedRun) -> int:
        """Add keys from the start of ``batch`` until the container is full, and return the number consumed."""
        n_consumed = 0
        while n_consumed < len(batch.keys) and self._size <= self._capacity:
            self._insert(batch.part(slice(n_consumed, n_consumed + self._capacity)))
            n_consumed += self._capacity
        return min(n_consumed, len(batch.keys))

    def entries(self) -> SortedRun:
        return self._entries.part(slice(self._size))

    def run(self) -> SortedRun:
        return self.entries().part(np.argsort(self.entries().keys))

    def _insert(self, batch: SortedRun) -> None:
        slots, (keys, counts) = self._slots, self._entries
        positions = (hash_keys(batch.keys) % np.uint64(len(slots))).astype(np.intp)
        while len(positions):
            # When several keys collide on an empty slot, the last write wins.
            candidates = np.flatnonzero(slots[positions] == 0)
            slots[positions[candidates]] = candidates
            inserted = candidates[slots[positions[candidates]] == candidates]
            keys[self._size : self._size + len(inserted)] = batch.keys[inserted]
            slots[positions[inserted]] = self._size + 1 + np.arange(len(inserted))
            self._size += len(inserted)

            entry_indices = slots[positions] - 1
            is_match = keys[entry_indices] == batch.keys
            np.add.at(counts, entry_indices[is_match], batch.counts[is_match])
            batch = batch.part(~is_match)
            positions = (positions[~is_match] + 1) % len(slots)


class _TrieNode:
    """Range-partitions keys by the id at ``depth``. Each child is a container or, for a single id, a nested node."""

    def __init__(self, key_format: KeyFormat, capacity: int, depth: int):
        self._format = key_format
        self._capacity = capacity
        self._depth = depth
        self._lowest_ids = [0]
        self.children: list[_HashContainer | _TrieNode] = [self._new_container()]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, batch: SortedRun) -> int:
        """Add every key in ``batch``, bursting containers as they fill up."""
        pending = [batch]
        while pending:
            entries, pending = _concat_runs(pending), []
            child_indices = (
                np.searchsorted(self._lowest_ids, self._ids(entries), "right") - 1
            )
            order = np.argsort(
                child_indices.astype(np.min_scalar_type(len(self.children))),
                kind="stable",
            )
            offsets = lengths_to_offsets(np.bincount(child_indices))
            # Iterate in reverse, because a burst shifts the indices of later children.
            for index in np.flatnonzero(np.diff(offsets))[::-1]:
                child_entries = entries.part(order[offsets[index] : offsets[index + 1]])
                n_consumed = self.children[index].add(child_entries)
                if n_consumed < len(child_entries.keys):
                    pending += [
                        self._burst(index),
                        child_entries.part(slice(n_consumed, None)),
                    ]
        return len(batch.keys)

    def run(self) -> SortedRun:
        return _concat_runs(child.run() for child in self.children)

    def take(self, index: int) -> SortedRun:
        child, self.children[index] = self.children[index], self._new_container()
        return child.run()

    def _burst(self, index: int) -> SortedRun:
        """Split a container at its median id, or create a child node for its only id. Return entries to reinsert."""
        entries = self.children[index].entries()
        ids = np.sort(self._ids(entries))
        min_id, median_id, max_id = (
            int(ids[position]) for position in (0, len(ids) // 2, -1)
        )
        children = [self._new_container(), self._new_container()]
        if min_id < max_id:
            split_points = [max(median_id, min_id + 1)]
        else:
            split_points = [min_id, min_id + 1]
            children.insert(1, _TrieNode(self._format, self._capacity, self._depth + 1))
        self._lowest_ids[index + 1 : index + 1] = split_points
        self.children[index : index + 1] = children
        return entries

    def _ids(self, entries: SortedRun) -> np.ndarray:
        return self._format.unpack(entries.keys)[:, self._depth].astype(np.int64)

    def _new_container(self) -> _HashContainer:
        return _HashContainer(self._format, self._capacity)
