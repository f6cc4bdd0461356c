"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

Sequences with the same layout are run-length encoded as ranges, so time and memory scale with the
capacity rather than the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """Assignment of the pieces of one ``length`` with ranks in [``first_rank``, ``end_rank``).

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``abreast`` of them, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    abreast: int
    first_offset: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = 48,
    small_thresholds: Sequence[float] = (1 / 8, 1 / 4, 1 / 3),
) -> list[Placement]:
    """Pack ``counts[length]`` pieces of each length into sequences numbered from 0.

    A piece is large if it exceeds a threshold fraction of the capacity without filling a whole
    sequence. Large pieces are rounded up within ``groups`` groups of equal cardinality, and the
    configuration LP is solved for the rounded sizes. Actual pieces then fill the resulting slots,
    and the rest are packed by best-fit decreasing. Each of ``small_thresholds`` is tried, since a
    higher threshold leaves more small pieces to fill gaps but fewer for the LP to optimise.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")

    def pack(small_threshold: float) -> _Packer:
        large_counts = {
            n: count
            for n, count in counts.items()
            if small_threshold * capacity < n < capacity
        }
        packer = _Packer(counts, capacity)
        for sizes, repeats in solve_configuration_lp(
            round_up_lengths(large_counts, groups), capacity
        ):
            packer.substitute(sizes, repeats)
        for length in sorted(counts, reverse=True):
            packer.best_fit(length)
        return packer

    return min(
        map(pack, small_thresholds), key=lambda packer: packer.sequences
    ).placements


def round_up_lengths(counts: Mapping[int, int], groups: int) -> Counter:
    """Return counts per size after rounding each equal-sized group up to its maximum length."""
    lengths = sorted(counts)
    cumulative_counts = np.cumsum([counts[length] for length in lengths])
    total, rounded = sum(counts.values()), Counter()
    for group in range(groups):
        start = total * group // groups
        end = total * (group + 1) // groups
        if end > start:
            rounded[lengths[np.searchsorted(cumulative_counts, end)]] += end - start
    return rounded


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return configurations (lists of sizes that fit a sequence) with repeat counts, rounded down.

    Solves the linear program over all configurations by column generation (Gilmore and Gomory,
    1961). Every basis covers the demand, so reaching the iteration limit does not drop any pieces.
    """
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    demand_vector = np.array([demand[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    for _ in range(20 * len(sizes)):
        basis_inverse = np.linalg.inv(basis)
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            (
                (basis_inverse @ demand_vector)[candidates] / direction[candidates]
            ).argmin()
        ]
        basis[:, leaving] = entering
    repeats = np.floor(np.linalg.solve(basis, demand_vector) + _TOLERANCE)
    configurations = [
        (np.repeat(sizes, column).tolist(), int(n))
        for column, n in zip(basis.T, repeats)
    ]
    return sorted((entry for entry in configurations if entry[1] > 0), reverse=True)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the count of each size in the optimum."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > 0):
        size = sizes[item]
        for start in range(size, capacity + 1, size):
            window = slice(start, min(start + size, capacity + 1))
            value_with_item = (
                best_value[window.start - size : window.stop - size] + prices[item]
            )
            last_item[window][value_with_item > best_value[window]] = item
            np.maximum(best_value[window], value_with_item, out=best_value[window])
    item_counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        item_counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return item_counts


class _SequenceRange(NamedTuple):
    """``count`` consecutive sequences starting at ``first``, each with ``room`` free tokens."""

    room: int
    first: int
    count: int


class _Packer:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._counts = counts
        self._left = Counter(counts)
        self._lengths = sorted(length for length in +self._left if length < capacity)
        self._runs: list[_SequenceRange] = []
        self.sequences = 0

    def substitute(self, sizes: list[int], repeats: int) -> None:
        """Fill ``repeats`` sequences of a configuration with actual pieces."""
        while repeats and (layout := self._longest_for(sizes)):
            count = min(
                repeats,
                *(self._left[n] // per_sequence for n, per_sequence in layout.items()),
            )
            seq_range = self._open(count)
            for length, per_sequence in layout.items():
                seq_range = self._place(seq_range, length, per_sequence)
                if not self._left[length]:
                    self._lengths.remove(length)
            insort(self._runs, seq_range)
            repeats -= count

    def _longest_for(self, sizes: list[int]) -> Counter:
        """Pick the longest remaining piece that fits each slot, carrying unused space forward."""
        layout = Counter()
        free_space = self._capacity - sum(sizes)
        for size in sizes:
            free_space += size
            for index in reversed(range(bisect_right(self._lengths, free_space))):
                length = self._lengths[index]
                if self._left[length] > layout[length]:
                    layout[length] += 1
                    free_space -= length
                    break
        return layout

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length where it leaves the least free space."""
        while remaining := self._left[length]:
            index = bisect_left(self._runs, (length,))
            if index < len(self._runs):
                free_space, first_sequence, count = self._runs.pop(index)
            else:
                free_space, first_sequence, count = self._open(
                    max(remaining // (self._capacity // length), 1)
                )
            per_sequence = min(free_space // length, remaining)
            num_used = min(count, remaining // per_sequence)
            insort(
                self._runs,
                self._place(
                    _SequenceRange(free_space, first_sequence, num_used),
                    length,
                    per_sequence,
                ),
            )
            if num_used < count:
                insort(
                    self._runs,
                    _SequenceRange(
                        free_space, first_sequence + num_used, count - num_used
                    ),
                )

    def _open(self, count: int) -> _SequenceRange:
        self.sequences += count
        return _SequenceRange(self._capacity, self.sequences - count, count)

    def _place(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        rank = self._counts[length] - self._left[length]
        num_pieces = seq_range.count * per_sequence
        offset = self._capacity - seq_range.room
        self.placements.append(
            Placement(
                length, rank, rank + num_pieces, seq_range.first, per_sequence, offset
            )
        )
        self._left[length] -= num_pieces
        return seq_range._replace(room=seq_range.room - per_sequence * length)
