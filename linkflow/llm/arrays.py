"""NumPy helpers for ragged arrays: many short segments in one flat array, with ``offsets`` marking their starts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and position within its segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=totals.dtype
    )
    return totals


def count_remaining_in_segment(offsets: np.ndarray) -> np.ndarray:
    """For each element, count the elements remaining in its segment, including itself."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of which of ``size`` positions fall in any range. Ranges may overlap or extend out of bounds."""
    start_counts, end_counts = (
        np.bincount(np.clip(endpoints, 0, size), minlength=size + 1)
        for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the window starting at each position. The caller must drop windows that extend past their segment."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    terms = hashes * powers(GOLDEN_GAMMA)
    prefix_sums = np.cumsum(
        np.concatenate(
            [np.zeros(1, np.uint64), terms, np.zeros(window_size - 1, np.uint64)]
        )
    )
    return (prefix_sums[window_size:] - prefix_sums[: len(hashes)]) * powers(
        pow(GOLDEN_GAMMA, -1, 2**64)
    )


def repeated(
    hashes: np.ndarray, segment_ids: np.ndarray, first_too: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each segment. The first occurrence is flagged only if ``first_too`` is set."""
    return pd.Index(hashes ^ mix64(segment_ids)).duplicated(
        keep=False if first_too else "first"
    )


def to_byte_planes(records: np.ndarray) -> bytes:
    """Byte-shuffle records (all first bytes, then all second bytes, etc.) so near-constant bytes compress well."""
    return records.view(np.uint8).reshape(-1, records.itemsize).T.copy().tobytes()


def from_byte_planes(buffers: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decode one or more :func:`to_byte_planes` buffers and concatenate their records."""
    planes = np.hstack(
        [
            np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
            for buffer in buffers
        ]
    )
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
