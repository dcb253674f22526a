"""Solve the cutting-stock problem for a histogram of sizes using column generation (Gilmore and Gomory, 1961).

Runtime depends on the number of distinct sizes, not on the number of items.
"""

from typing import NamedTuple

import numpy as np

# Relative optimality gap at which the LP solver stops, on top of an absolute gap of 0.25 bins.
TOLERANCE = 1e-5

_INITIAL_TRUST_RADIUS = 2.0**-10


class Pattern(NamedTuple):
    """A cutting pattern used for `bins` bins, each holding `counts[size]` items of each size."""

    counts: dict[int, int]
    bins: int


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one row per size with the highest-value pattern containing it, using one unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    ):
        values = prices[:n_fitting] + best_value[space - sizes[:n_fitting]]
        if n_fitting and values[best := values.argmax()] > 0:
            best_value[space], last_item[space] = values[best], best

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_space] >= 0)):
        added = last_item[free_space[active]]
        patterns[active, added] += 1
        free_space[active] -= sizes[added]
    return patterns


def _find_fullest_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern of `remaining` items that includes the largest one, preferring large items."""
    pattern = np.zeros(len(sizes), np.int64)
    largest = np.flatnonzero(remaining)[-1]
    pattern[largest], free_space = 1, int(capacity - sizes[largest])
    items = np.repeat(
        np.arange(len(sizes)), np.minimum(remaining - pattern, free_space // sizes)
    )
    # Bit n of subset_sums[i] is set if a subset of the first i items sums to n.
    subset_sums = [1]
    capacity_mask = (2 << free_space) - 1
    for size in sizes[items].tolist():
        subset_sums.append((subset_sums[-1] | subset_sums[-1] << size) & capacity_mask)
    target = subset_sums.pop().bit_length() - 1
    for item, size, reachable in zip(
        items[::-1], sizes[items[::-1]].tolist(), reversed(subset_sums)
    ):
        if size <= target and reachable >> (target - size) & 1:
            pattern[item] += 1
            target -= size
    return pattern


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis from the fullest patterns, using each fractionally until one of its sizes is exhausted."""
    remaining, basis = demand.copy(), []
    while remaining.any():
        pattern = _find_fullest_pattern(
            sizes, np.ceil(remaining).astype(np.int64), capacity
        )
        used = np.flatnonzero(pattern)
        limiting = used[(remaining[used] / pattern[used]).argmin()]
        remaining[used] = np.maximum(
            remaining[used] - pattern[used] * remaining[limiting] / pattern[limiting],
            1e-12,
        )
        remaining[limiting] = 0
        basis.append(pattern)
    return np.array(basis, float)


class _MasterProblem:
    """Revised simplex state of the restricted master problem, the LP over the patterns generated so far."""

    def __init__(self, patterns: np.ndarray, demand: np.ndarray):
        self.patterns = patterns
        self.inverse = np.linalg.inv(patterns.T)
        self.bins = np.maximum(self.inverse @ demand, 0)
        self.prices = self.inverse.sum(axis=0)

    def offer(self, pattern: np.ndarray) -> bool:
        """Pivot `pattern` into the basis if its reduced cost is negative, and return whether it entered."""
        used = np.flatnonzero(pattern)
        if (gain := pattern[used] @ self.prices[used] - 1) < 1e-6:
            return False
        direction = self.inverse[:, used] @ pattern[used]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[(self.bins[candidates] / direction[candidates]).argmin()]
        pivot_row = self.inverse[leaving] / direction[leaving]
        step = self.bins[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(abs(direction) > 1e-11)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.bins = np.maximum(self.bins - step * direction, 0)
        self.patterns[leaving], self.inverse[leaving], self.bins[leaving] = (
            pattern,
            pivot_row,
            step,
        )
        self.prices = self.prices - gain * pivot_row
        return True


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns (one per row) and fractional bin counts that meet `demand` with the fewest bins.

    The knapsack pricing problem generates new patterns from the simplex dual prices. The duals oscillate, so they
    are smoothed towards the prices with the best lower bound so far (Wentges, 1997). Smoothing is reduced whenever
    no improving pattern is found. Each demand is perturbed slightly to keep degenerate pivots from cycling.
    """
    demand = demand * (1 + np.random.RandomState(0).uniform(1e-7, 1e-6, len(sizes)))
    master = _MasterProblem(_build_greedy_basis(sizes, demand, capacity), demand)
    best_prices = sizes / capacity
    trust_radius = _INITIAL_TRUST_RADIUS
    while (
        master.bins.sum() > best_prices @ demand * (1 + TOLERANCE) + 0.25
        and trust_radius <= 1
    ):
        prices = best_prices + trust_radius * (master.prices - best_prices)
        candidates = _solve_pricing_problem(sizes, prices, capacity)
        values = candidates @ prices
        if prices @ demand / values.max() > best_prices @ demand:
            best_prices = prices / values.max()
        if not sum(
            master.offer(pattern) for pattern in candidates[np.argsort(-values)]
        ):
            trust_radius *= 2
    return master.patterns.astype(np.int64), master.bins


def plan_bins(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly `histogram[size]` items of each size (1 to `capacity`) into few bins.

    The LP bin counts are rounded down, then rounded up where enough items remain. Any remaining items are packed
    greedily, fullest pattern first.
    """
    if not histogram:
        return []
    sizes, remaining = np.array(sorted(histogram.items()), np.int64).T
    plan = []

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        used = np.flatnonzero(pattern)
        if bins := int(min(max_bins, (remaining[used] // pattern[used]).min())):
            remaining[used] -= bins * pattern[used]
            plan.append(
                Pattern(dict(zip(sizes[used].tolist(), pattern[used].tolist())), bins)
            )

    patterns, bins = solve_lp_relaxation(sizes, remaining, capacity)
    for pattern, bin_count in zip(patterns, bins):
        allocate_bins(pattern, int(bin_count))
    for index in np.argsort(-(bins % 1), kind="stable"):
        allocate_bins(patterns[index], round(bins[index] % 1))
    while remaining.any():
        allocate_bins(
            _find_fullest_pattern(sizes, remaining, capacity), remaining.max()
        )
    return plan
