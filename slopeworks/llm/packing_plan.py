"""Plan which piece lengths to pack together, using only the length histogram.

Implements non-negative least squares histogram packing (Krell et al., 2021). The cost depends on
the window size rather than the corpus size, since pieces of equal length are handled in bulk.

Common lengths are solved for first, using combinations that repeat a length. The remainder is then
solved using combinations of distinct lengths, and anything still left is packed greedily.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from slopeworks.llm.arrays import lengths_to_offsets

SOLVER_STEPS = 500
MIXED_ROUNDS = 8

_length = attrgetter("length")


class Slot(NamedTuple):
    """Placement of a range of pieces of one ``size``, with ranks starting at ``first_rank``.

    Each piece contributes ``length`` tokens after the first ``skip``. Each sequence starting with
    ``first_sequence`` holds ``per_sequence`` consecutive pieces, beginning at ``offset``.
    """

    size: int
    first_rank: int
    pieces: int
    skip: int
    length: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(histogram: np.ndarray, depth: int, max_padding: int) -> list[Slot]:
    """Pack ``histogram[n]`` pieces of each size ``n`` into sequences of the maximum size.

    Every sequence except the last needs at most ``max_padding`` padding tokens.
    """
    groups = {
        size: _PieceGroup(size, 0, int(n), size)
        for size, n in enumerate(histogram)
        if n
    }
    plan = _Plan()

    def solve_and_assign(generate_combinations) -> int:
        """Solve for the remaining pieces and return the number of sequences added to the plan."""
        remaining_counts = np.zeros_like(histogram)
        sequences_before = plan.sequences
        remaining_counts[list(groups)] = [group.pieces for group in groups.values()]
        sizes, multiplicities = generate_combinations(remaining_counts > 0, depth)
        repeats = solve_repeats(sizes, multiplicities, remaining_counts)
        for idx in np.argsort(-repeats, kind="stable")[
            : np.count_nonzero(repeats > 0.5)
        ]:
            parts = zip(sizes[idx].tolist(), multiplicities[idx].tolist())
            plan.repeat(
                [(groups[size], n, size) for size, n in parts if n], round(repeats[idx])
            )
        return plan.sequences - sequences_before

    solve_and_assign(combinations)
    # Exhausting a size makes other sizes adjacent, which allows new combinations.
    for _ in range(MIXED_ROUNDS):
        if not solve_and_assign(mixed_combinations):
            break

    remaining = [group for group in groups.values() if group.pieces]
    while remaining:
        parts = _fill_greedily(remaining, len(histogram) - 1, max_padding)
        for tail in plan.repeat(parts):
            insort(remaining, tail, key=_length)
        for group in {group for group, _, _ in parts if not group.pieces}:
            del remaining[
                remaining.index(
                    group, bisect_left(remaining, group.length, key=_length)
                )
            ]
    return plan.slots


def combinations(size_mask: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """List all ways to fill the window exactly with up to ``depth`` pieces of one or two sizes.

    Returns the two sizes in each combination and their multiplicities.
    """
    window = len(size_mask) - 1
    longer = np.flatnonzero(size_mask)
    combos = []
    for n in range(1, depth + 1):
        combos += [(size, size, n, 0) for size in longer[longer * n == window]]
        for m in range(1, depth - n + 1):
            shorter, remainder = np.divmod(window - n * longer, m)
            fits = (
                (remainder == 0)
                & (shorter < longer)
                & size_mask[np.maximum(shorter, 0)]
            )
            combos += [(a, b, n, m) for a, b in zip(longer[fits], shorter[fits])]
    table = np.array(combos, np.int64).reshape(-1, 4)
    return table[:, :2], table[:, 2:]


def mixed_combinations(
    size_mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """List all ways to fill the window exactly with two runs of adjacent sizes, one piece per size.

    These cover sizes that are too rare to repeat within a sequence. Returns the sizes in each
    combination, zero-padded to ``depth``, and their multiplicities.
    """
    window = len(size_mask) - 1
    sizes = np.flatnonzero(size_mask)
    prefix_sums = lengths_to_offsets(sizes)
    run_sums = {n: prefix_sums[n:] - prefix_sums[:-n] for n in range(1, depth)}
    combos = [np.zeros((0, depth), np.int64)]
    for n in run_sums:
        for m in range(1, depth - n + 1):
            _, high, low = np.intersect1d(
                window - run_sums[n], run_sums[m], return_indices=True
            )
            indices = np.hstack(
                [high[:, None] + np.arange(n), low[:, None] + np.arange(m)]
            )
            combos.append(
                np.pad(sizes[indices[low + m <= high]], ((0, 0), (0, depth - n - m)))
            )
    table = np.concatenate(combos)
    return table, np.sign(table)


def solve_repeats(
    sizes: np.ndarray, multiplicities: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent. Each count's step size is the inverse of its row
    sum in the normal matrix, which bounds the curvature since no entry is negative.
    """

    def matvec(repeats):
        return np.bincount(
            sizes.ravel(), (multiplicities * repeats[:, None]).ravel(), len(histogram)
        )

    def rmatvec(per_size):
        return np.einsum("ij,ij->i", multiplicities, per_size[sizes])

    curvature = rmatvec(matvec(np.ones(len(sizes))))
    repeats = lookahead = np.zeros(len(sizes))
    for step in range(SOLVER_STEPS):
        updated = np.maximum(
            lookahead - rmatvec(matvec(lookahead) - histogram) / curvature, 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


@dataclass(eq=False)
class _PieceGroup:
    """Pieces of one size with consecutive ranks, whose last ``length`` tokens are unassigned."""

    size: int
    first_rank: int
    pieces: int
    length: int


# (piece group, pieces per sequence, tokens taken from each piece)
_Part = tuple[_PieceGroup, int, int]


class _Plan:
    def __init__(self):
        self.slots: list[Slot] = []
        self.sequences = 0

    def repeat(
        self, parts: list[_Part], max_repeats: float = np.inf
    ) -> list[_PieceGroup]:
        """Repeat a sequence layout while its groups allow, and return the tails of split pieces."""
        required_counts = Counter()
        for group, n, _ in parts:
            required_counts[group] += n
        repeats = min(
            max_repeats, *(group.pieces // n for group, n in required_counts.items())
        )
        offset, tails = 0, []
        for group, n, length in parts if repeats else ():
            piece_range = group.size, group.first_rank, n * repeats
            skip = group.size - group.length
            self.slots.append(
                Slot(*piece_range, skip, length, self.sequences, n, offset)
            )
            if length < group.length:
                tails.append(_PieceGroup(*piece_range, group.length - length))
            group.first_rank += n * repeats
            group.pieces -= n * repeats
            offset += n * length
        self.sequences += repeats
        return tails


def _fill_greedily(
    groups: list[_PieceGroup], window: int, max_padding: int
) -> list[_Part]:
    """Take the longest pieces that fit, then split one more if the gap exceeds ``max_padding``."""
    selected_counts: dict[_PieceGroup, int] = {}
    free_space, idx = window, len(groups)
    while (idx := bisect_right(groups, free_space, hi=idx, key=_length) - 1) >= 0:
        group = groups[idx]
        selected_counts[group] = min(group.pieces, free_space // group.length)
        free_space -= selected_counts[group] * group.length
    parts = [(group, n, group.length) for group, n in selected_counts.items()]
    group_to_split = next(
        (
            group
            for group in reversed(groups)
            if group.pieces > selected_counts.get(group, 0)
        ),
        None,
    )
    return (
        [*parts, (group_to_split, 1, free_space)]
        if group_to_split and free_space > max_padding
        else parts
    )
