"""Bin packing from a length histogram using linear grouping.

Implements the scheme of Fernandez de la Vega and Lueker (1981), solving the configuration LP by
column generation (Gilmore and Gomory, 1961). All steps operate on piece counts rather than
individual pieces, so the problem size depends on the capacity and not on the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np

# The LP has converged when no configuration can save more than this fraction of the sequences.
_TOLERANCE = 1e-4
_MAX_PRICING_ROUNDS = 200


class Fill(NamedTuple):
    """A packing pattern and the number of ``sequences`` that use it.

    ``runs`` lists its ``(length, count)`` pairs, and ``room`` is the unused capacity per sequence.
    """

    room: int
    sequences: int
    runs: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, num_pieces: int, num_sequences: int) -> "Fill":
        return Fill(
            self.room - length * num_pieces,
            num_sequences,
            (*self.runs, (length, num_pieces)),
        )


def group_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[list[int]]]:
    """Partition the pieces, longest first, into groups of equal cardinality.

    Return a mapping from each group's maximum length, to which its pieces are rounded up, to its
    ``[length, count]`` pairs.
    """
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups: dict[int, deque[list[int]]] = {}
    free_slots = rounded_length = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, rounded_length = cardinality, length
            assigned = min(count, free_slots)
            groups.setdefault(rounded_length, deque()).append([length, assigned])
            count = count - assigned
            free_slots = free_slots - assigned
    return groups


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > 0):
        size, price = sizes[index], prices[index]
        while size <= capacity:
            candidate_value = value[:-size] + price
            last_item[size:][candidate_value > value[size:]] = index
            np.maximum(value[size:], candidate_value, out=value[size:])
            size, price = 2 * size, 2 * price
    configurations = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[free_capacity] >= 0)):
        added = last_item[free_capacity[active_rows]]
        configurations[active_rows, added] += 1
        free_capacity[active_rows] -= sizes[added]
    return configurations


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP with the revised simplex method.

    Return the configurations, as rows of piece counts per size, and the fractional usage of each
    that meets the demand. Every intermediate basis is a feasible packing.
    """
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands to avoid degeneracy: equal values tie in every ratio test and stall.
    usage = inverse @ (demand + np.random.default_rng(0).uniform(0, 1e-4, len(sizes)))
    for _ in range(_MAX_PRICING_ROUNDS):
        prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, prices, capacity)
        lower_bound = max(
            usage.sum() / (candidates @ prices).max(), sizes @ demand / capacity
        )
        if usage.sum() <= lower_bound * (1 + _TOLERANCE):
            break
        for _ in sizes:
            entering = candidates[(candidates @ inverse.sum(axis=0)).argmax()]
            direction = inverse @ entering
            if direction.sum() <= 1 + _TOLERANCE:
                break
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = usage[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            usage -= step * direction
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], usage[leaving], inverse[leaving] = entering, step, pivot_row
    return basis.astype(int), usage


def _assign_group_pieces(fills: list[Fill], group: deque[list[int]]) -> list[Fill]:
    """Add one piece from ``group`` to each sequence until the group is exhausted.

    Pieces are added at their unrounded length, and ``group`` is consumed in place.
    """
    updated_fills = []
    for fill in fills:
        remaining = fill.sequences
        while remaining and group:
            length, count = group[0]
            assigned = min(remaining, count)
            updated_fills.append(fill.adding(length, 1, assigned))
            remaining, group[0][1] = remaining - assigned, count - assigned
            if assigned == count:
                group.popleft()
        if remaining:
            updated_fills.append(fill._replace(sequences=remaining))
    return updated_fills


def pack_best_fit_decreasing(
    fills: list[Fill], histogram: Mapping[int, int], capacity: int
) -> list[Fill]:
    """Pack each piece, longest first, into the fullest sequence that fits it, or a new sequence."""
    fills = sorted([*fills, Fill(capacity, sum(histogram.values()))])
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            fill = fills.pop(bisect_left(fills, (length,)))
            num_pieces = min(fill.room // length, count)
            num_sequences = min(fill.sequences, count // num_pieces)
            insort(fills, fill.adding(length, num_pieces, num_sequences))
            if num_sequences < fill.sequences:
                insort(fills, fill._replace(sequences=fill.sequences - num_sequences))
            count -= num_pieces * num_sequences
    return [fill for fill in fills if fill.runs]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_threshold: float
) -> list[Fill]:
    """Build a packing plan for exactly the pieces in ``histogram``, which maps lengths to counts.

    Best-fit decreasing handles pieces no longer than ``small_threshold * capacity``, pieces that
    fill a whole sequence, and the few left over after rounding down the LP solution.
    """
    large = {
        n: count
        for n, count in histogram.items()
        if small_threshold * capacity < n < capacity
    }
    remaining = Counter({n: count for n, count in histogram.items() if n not in large})
    fills: list[Fill] = []
    if groups := group_linearly(large, num_groups):
        sizes = np.array(list(groups))
        demand = np.array(
            [sum(count for _, count in group) for group in groups.values()]
        )
        for configuration, usage in zip(
            *solve_configuration_lp(sizes, demand, capacity)
        ):
            configuration_fills = [Fill(capacity, max(int(usage + 0.01), 0))]
            for size in np.repeat(sizes, configuration):
                configuration_fills = _assign_group_pieces(
                    configuration_fills, groups[size]
                )
            fills += configuration_fills
    for group in groups.values():
        for length, count in group:
            remaining[length] += count
    return pack_best_fit_decreasing(fills, remaining, capacity)


def find_shortest_plan(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_thresholds: Iterable[float],
) -> list[Fill]:
    """Try each small-piece threshold and return the first plan with the fewest sequences.

    A low threshold suits a corpus of mostly long pieces. When short pieces are common, it leaves
    gaps too small for any of them, so a higher threshold packs better.
    """
    plans = (
        plan_packing(histogram, capacity, num_groups, threshold)
        for threshold in small_thresholds
    )
    return min(plans, key=lambda plan: sum(fill.sequences for fill in plan))
