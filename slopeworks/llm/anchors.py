"""Compute each sliding window's anchor (minimizer): the substring with the smallest hash.

An anchor depends only on the window's bytes, so identical windows have the same anchor at the same
offset. Adjacent windows usually share an anchor too, and are grouped into a single *run*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slopeworks.llm.arrays import change_mask

# Small enough for the working arrays to fit in the CPU cache.
WINDOWS_AT_ONCE = 1 << 15

_BASE = 0x9E3779B97F4A7C15


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Each run covers ``windows`` windows from byte offset ``start`` of the text at index ``text``.
    ``lead`` is the anchor's offset within the first window.
    """

    anchor: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray


def count_anchor_offsets(length: int) -> int:
    """Count the candidate anchor offsets in a window. An anchor spans over a third of it."""
    return 1 << max((2 * length // 3).bit_length() - 1, 0)


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[WindowRuns]:
    """Yield runs covering all ``length``-byte windows within each text concatenated in ``data``."""
    num_candidates = count_anchor_offsets(length)
    width = length - num_candidates + 1
    block_size = WINDOWS_AT_ONCE + length - 1
    powers, inverse_powers = (
        np.full(block_size, base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    inverse_powers *= np.uint64(_BASE)
    position_bits = block_size.bit_length()
    positions = np.arange(block_size, dtype=np.uint64)
    boundaries = np.union1d(offsets, offsets - length + 1)

    for block_start in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        block = data[block_start : block_start + block_size]
        sums = np.cumulative_sum(block * powers[: len(block)], include_initial=True)
        hashes = (sums[width:] - sums[:-width]) * inverse_powers[: len(sums) - width]
        # Store the position in the low bits to break hash ties in favor of the leftmost substring.
        minimizers = hashes >> position_bits << position_bits | positions[: len(hashes)]
        for step in (1 << n for n in range(num_candidates.bit_length() - 1)):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        is_run_start = change_mask(minimizers)
        low, high = np.searchsorted(
            boundaries, [block_start, block_start + len(is_run_start)]
        )
        is_run_start[boundaries[low:high] - block_start] = True
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(is_run_start))
        text_idx = np.searchsorted(offsets, block_start + run_starts, "right") - 1
        valid = block_start + run_starts + length <= offsets[text_idx + 1]
        run_starts = run_starts[valid]
        run_lengths = run_lengths[valid]
        text_idx = text_idx[valid]
        anchor_pos = (minimizers[run_starts] % (1 << position_bits)).astype(np.int64)
        start = block_start + run_starts - offsets[text_idx]
        yield WindowRuns(
            hashes[anchor_pos].view(np.int64),
            text_idx,
            start,
            run_lengths,
            anchor_pos - run_starts,
        )
