"""Cutting-stock solver based on column generation (Gilmore and Gomory 1961).

The input is a histogram of sizes, so the cost depends on the bin capacity and not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_PRICING_ROUNDS_PER_SIZE = 50


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int, tolerance: float = 5e-4
) -> dict[Pattern, int]:
    """Return the number of bins per pattern needed to pack exactly ``demand[size]`` items of each size.

    The LP relaxation is solved to within ``tolerance`` of its lower bound and rounded down. That leaves less than
    one bin per size unpacked, and the remaining items are packed with best-fit decreasing.
    """
    remaining, bin_counts = Counter(demand), Counter()
    for pattern, amount in solve_lp_relaxation(demand, capacity, tolerance).items():
        size_counts = Counter(pattern)
        if num_bins := min(
            int(amount + 1e-6),
            *(remaining[size] // count for size, count in size_counts.items()),
        ):
            bin_counts[pattern] += num_bins
            remaining.subtract(
                {size: count * num_bins for size, count in size_counts.items()}
            )
    bin_counts.update(
        _pack_best_fit(sorted(remaining.elements(), reverse=True), capacity)
    )
    return dict(sorted(bin_counts.items(), reverse=True))


def solve_lp_relaxation(
    demand: Mapping[int, int], capacity: int, tolerance: float
) -> dict[Pattern, float]:
    """Minimize the fractional bin count using the revised simplex method with knapsack-based column generation."""
    sizes = np.array(sorted(size for size, count in demand.items() if count), int)
    if not len(sizes):
        return {}
    demand_vector = np.array([demand[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    lower_bound = demand_vector @ sizes / capacity
    for _ in range(_PRICING_ROUNDS_PER_SIZE * len(sizes)):
        basis_inv = np.linalg.inv(basis)
        amounts = np.maximum(basis_inv @ demand_vector, 0)
        dual_prices = basis_inv.sum(axis=0)
        columns = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        # Scaling the prices so that no pattern's value exceeds 1 makes them dual feasible, giving a lower bound.
        lower_bound = max(
            lower_bound, dual_prices @ demand_vector / (columns @ dual_prices).max()
        )
        if amounts.sum() <= lower_bound * (1 + tolerance + _EPSILON):
            break
        for _ in sizes:
            column_values = columns @ basis_inv.sum(axis=0)
            if column_values.max() <= 1 + _EPSILON:
                break
            _pivot(basis, basis_inv, amounts, columns[column_values.argmax()])
    solution = zip(basis.T, np.linalg.solve(basis, demand_vector))
    return {
        tuple(np.repeat(sizes, counts)[::-1].tolist()): float(amount)
        for counts, amount in solution
        if amount > 0
    }


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack DP table."""
    best_value = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)))
    for sub_capacity in range(sizes[0], capacity + 1):
        num_feasible = np.searchsorted(sizes, sub_capacity, "right")
        candidates = (
            best_value[sub_capacity - sizes[:num_feasible]] + dual_prices[:num_feasible]
        )
        if candidates[best_idx := candidates.argmax()] > 0:
            best_value[sub_capacity], counts[sub_capacity] = (
                candidates[best_idx],
                counts[sub_capacity - sizes[best_idx]],
            )
            counts[sub_capacity, best_idx] += 1
    return counts[capacity - sizes] + np.eye(len(sizes))


def _pivot(
    basis: np.ndarray,
    basis_inv: np.ndarray,
    amounts: np.ndarray,
    entering_column: np.ndarray,
) -> None:
    """Pivot ``entering_column`` into the basis in place, choosing the leaving column by the minimum ratio test."""
    direction = basis_inv @ entering_column
    ratios = np.divide(
        amounts + _EPSILON,
        direction,
        out=np.full(len(amounts), np.inf),
        where=direction > 1e-7,
    )
    leaving = ratios.argmin()
    step = amounts[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    np.maximum(amounts - step * direction, 0, out=amounts)
    basis_inv -= np.outer(direction, pivot_row)
    basis[:, leaving], amounts[leaving], basis_inv[leaving] = (
        entering_column,
        step,
        pivot_row,
    )


def _pack_best_fit(items: list[int], capacity: int) -> list[Pattern]:
    bins: list[list[int]] = [[] for _ in items]
    free_space = np.full(len(items), capacity)
    for size in items:
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        bins[best_bin].append(size)
        free_space[best_bin] -= size
    return [tuple(sizes) for sizes in bins if sizes]
