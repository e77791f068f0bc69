"""Executor-side NumPy helpers for ragged and sorted arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. Return starts, ends and group keys."""
    order = np.lexsort((starts, *reversed(keys)))
    starts, ends, keys = starts[order], ends[order], [key[order] for key in keys]
    # Shift each group past the previous one so a single running maximum works for all groups.
    shift = (
        np.cumsum(change_mask(*keys)) * (int(ends.max(initial=0)) + 1) if keys else 0
    )
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts + shift)[1:] > np.maximum.accumulate(ends + shift)[:-1]
    indices = np.flatnonzero(is_span_start)
    return (
        starts[indices],
        np.maximum.reduceat(ends, indices),
        *(key[indices] for key in keys),
    )


def search_sorted_matches(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find all matches of ``keys`` in a sorted array. Return key indices and match positions."""
    starts = np.searchsorted(sorted_values, keys)
    counts = np.searchsorted(sorted_values, keys, "right") - starts
    return segment_ids(counts), concat_ranges(starts, counts)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
