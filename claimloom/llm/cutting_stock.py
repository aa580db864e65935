"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

Given the demand for each item width, minimize the number of fixed-capacity bins needed to pack all
items. A pattern specifies how many items of each width share a bin. A linear program chooses how
often to use each pattern, and a knapsack over its dual prices generates better patterns. The cost
depends only on the capacity, not on the number of items.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterator, Mapping

import numpy as np

# Stop when the relative optimality gap, or the improvement over _MAX_STALLED_ROUNDS pricing rounds,
# is within this tolerance. Every basis is a feasible packing, so stopping early never drops items.
TOLERANCE = 1e-4
_MAX_STALLED_ROUNDS = 40

# Gains, pivots and shortfalls below this threshold are treated as rounding errors.
_EPSILON = 1e-7
# Each demand is increased by a different amount, up to this value, to avoid degeneracy.
_PERTURBATION = 1e-3
_PIVOTS_PER_PRICING = 16


def solve_cutting_stock(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that meet the demand exactly.

    The LP solution is rounded down, then up wherever enough items remain for the pattern. This
    leaves less than one bin per width, and the remainder is packed greedily, widest item first.

    Args:
        widths: distinct item widths in ascending order, between 1 and the capacity.
        demand: the number of items of each width.
        capacity: the width of a bin.
    """
    patterns, usage = solve_relaxation(widths, demand, capacity)
    remaining = demand.astype(np.int64)
    bin_counts = np.zeros(len(usage), np.int64)
    for rounded in (np.floor(usage + _EPSILON), np.ceil(usage - _EPSILON)):
        for index in np.argsort(bin_counts - usage, kind="stable"):
            extra_bins = min(
                int(rounded[index]) - bin_counts[index],
                _max_pattern_repeats(remaining, patterns[index]),
            )
            bin_counts[index] += extra_bins
            remaining -= extra_bins * patterns[index]
    rounded_plan = [
        (pattern, int(count)) for pattern, count in zip(patterns, bin_counts) if count
    ]
    return [*rounded_plan, *_fill_greedily(widths, remaining, capacity)]


def plan_width_splits(
    demand: Mapping[int, int], capacity: int, max_waste: float
) -> dict[int, list[int]]:
    """Return the widths to split, and their parts, to keep the waste ratio within ``max_waste``.

    The widest item of each wasteful pattern is split at a power of two until the target is met.
    """
    parts_by_width = {width: [width] for width in demand}
    min_bins = sum(width * count for width, count in demand.items()) / capacity
    while True:
        counts = Counter()
        for width, parts in parts_by_width.items():
            for part in parts:
                counts[part] += demand[width]
        widths, part_demand = histogram_to_arrays(counts)
        plan = solve_cutting_stock(widths, part_demand, capacity)
        wasteful_patterns = (
            pattern
            for pattern, _ in plan
            if pattern @ widths < capacity * (1 - max_waste)
        )
        widths_to_split = {
            int(widths[pattern > 0].max()) for pattern in wasteful_patterns
        } - {1}
        if not widths_to_split or sum(num_bins for _, num_bins in plan) <= math.ceil(
            min_bins / (1 - max_waste)
        ):
            return {
                width: parts
                for width, parts in parts_by_width.items()
                if len(parts) > 1
            }
        split_points = {
            part: 1 << (part - 1).bit_length() - 1 for part in widths_to_split
        }
        splits = {
            part: [split_point, part - split_point]
            for part, split_point in split_points.items()
        }
        for parts in parts_by_width.values():
            parts[:] = [
                subpart for part in parts for subpart in splits.get(part, [part])
            ]


def histogram_to_arrays(demand: Mapping[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Convert a histogram to parallel arrays of ascending widths and their demand."""
    widths = sorted(demand)
    return np.array(widths, np.int64), np.array(
        [demand[width] for width in widths], np.int64
    )


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (as rows) and their fractional bin counts.

    Uses the revised simplex method, starting from a greedy widest-first packing. The basis inverse
    is recomputed whenever incremental updates have caused numerical drift.
    """
    perturbed_demand = demand + _PERTURBATION * np.random.default_rng(0).random(
        len(widths)
    )
    patterns = _build_initial_basis(widths, perturbed_demand, capacity)
    inverse = _invert(patterns.T)
    lower_bound = widths @ perturbed_demand / capacity
    objective_history = deque([np.inf], _MAX_STALLED_ROUNDS)
    while len(widths):
        if np.abs(patterns @ inverse.sum(axis=0) - 1).max() > _EPSILON / 100:
            inverse = _invert(patterns.T)
        usage = inverse @ perturbed_demand
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_problem(widths, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (candidates @ dual_prices).max())
        if (
            min(usage.sum() - lower_bound, objective_history[0] - usage.sum())
            <= TOLERANCE * lower_bound
        ):
            break
        objective_history.append(usage.sum())
        for _ in range(_PIVOTS_PER_PRICING):
            gains = candidates @ dual_prices - 1
            if gains.max() <= _EPSILON:
                break
            entering = candidates[gains.argmax()]
            leaving = _pivot(inverse, usage, entering)
            patterns[leaving] = entering
            dual_prices -= gains.max() * inverse[leaving]
    return patterns, (inverse @ demand).clip(0, demand.sum())


def _build_initial_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build one greedy pattern per width. Each exhausts one width, so they form a basis."""
    patterns = np.zeros((len(widths), len(widths)), np.int64)
    remaining = demand.copy()
    available = np.full(len(widths), capacity)
    for pattern in patterns:
        pattern[:] = _build_greedy_pattern(widths, available, capacity)
        item_indices = np.flatnonzero(pattern)
        limiting_item = item_indices[
            (remaining[item_indices] / pattern[item_indices]).argmin()
        ]
        remaining -= remaining[limiting_item] / pattern[limiting_item] * pattern
        available[limiting_item] = 0
    return patterns


def _build_greedy_pattern(
    widths: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available)
    while len(
        candidates := np.flatnonzero((pattern < available) & (widths <= free_capacity))
    ):
        widest = candidates[-1]
        pattern[widest] = min(available[widest], free_capacity // widths[widest])
        free_capacity -= pattern[widest] * widths[widest]
    return pattern


def _solve_pricing_problem(
    widths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each width, return the highest-value pattern that contains it.

    One unbounded knapsack solves every capacity, including the capacity left after each item.
    """
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size, num_fitting in enumerate(
        np.searchsorted(widths, np.arange(capacity + 1), "right")
    ):
        values = dual_prices[:num_fitting] + best_values[size - widths[:num_fitting]]
        if num_fitting and values[best_item := values.argmax()] > 0:
            best_values[size], last_item[size] = values[best_item], best_item
    patterns = np.eye(len(widths))
    free_capacity = capacity - widths
    while len(unfilled := np.flatnonzero(last_item[free_capacity] >= 0)):
        added_items = last_item[free_capacity[unfilled]]
        patterns[unfilled, added_items] += 1
        free_capacity[unfilled] -= widths[added_items]
    return patterns


def _invert(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination, which is fast on a sparse basis.

    NumPy's multithreaded inversion can hang in a process that has forked, as happens with Spark.
    """
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for column in range(len(matrix)):
        pivot_index = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot_index] / augmented[pivot_index, column]
        augmented[pivot_index] = augmented[column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= augmented[nonzero_rows, column, None] * pivot_row
        augmented[column] = pivot_row
    return augmented[:, len(matrix) :].copy()


def _pivot(inverse: np.ndarray, usage: np.ndarray, entering: np.ndarray) -> int:
    """Pivot a pattern into the basis in place and return the index of the leaving pattern."""
    item_indices = np.flatnonzero(entering)
    direction = inverse[:, item_indices] @ entering[item_indices]
    candidate_rows = np.flatnonzero(direction > _EPSILON)
    # Break near-ties in the ratio test by choosing the largest pivot, for numerical stability.
    slack = usage[candidate_rows].clip(min=0)
    rates = direction[candidate_rows]
    is_near_min_ratio = slack / rates <= ((slack + _EPSILON) / rates).min()
    leaving = candidate_rows[(rates * is_near_min_ratio).argmax()]
    pivot_row = inverse[leaving] / direction[leaving]
    step = max(usage[leaving], 0) / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    inverse[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
    usage -= step * direction
    inverse[leaving], usage[leaving] = pivot_row, step
    return leaving


def _max_pattern_repeats(remaining: np.ndarray, pattern: np.ndarray) -> int:
    in_pattern = pattern > 0
    return int((remaining[in_pattern] // pattern[in_pattern]).min())


def _fill_greedily(
    widths: np.ndarray, remaining: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    while remaining.any():
        pattern = _build_greedy_pattern(widths, remaining, capacity)
        count = _max_pattern_repeats(remaining, pattern)
        remaining = remaining - count * pattern
        yield pattern, count
