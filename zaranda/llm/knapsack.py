"""Select how many documents of each length to sample to meet a token budget."""

from __future__ import annotations

import numpy as np

# Initial and maximum tokens reserved for the exact solver; its DP table is roughly the same size.
_INITIAL_RESERVE = 1 << 12
_MAX_RESERVE = 1 << 21


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive length fill ``budget`` tokens.

    Most of the budget is allocated proportionally to preserve the length distribution, and a
    bounded knapsack fills the remaining reserve. The reserve grows if there is no exact fit.
    Budgets up to two million tokens thus get the nearest achievable total, the lower one on ties.
    """
    length_gcd = np.gcd.reduce(lengths)
    reserve = _INITIAL_RESERVE
    while True:
        selected = _allocate_proportionally(
            lengths, counts, max(budget - reserve, 0), rng
        )
        selected += _solve_bounded_knapsack(
            lengths, counts - selected, budget - int(lengths @ selected), rng
        )
        abs_error = abs(budget - int(lengths @ selected))
        if 2 * abs_error <= length_gcd or reserve >= min(budget, _MAX_RESERVE):
            return selected
        reserve *= 8


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of every length, using randomised rounding within the budget."""
    fractional_parts, integer_parts = np.modf(
        counts * (budget / max(int(lengths @ counts), 1))
    )
    selected = integer_parts.astype(np.int64)
    candidates = np.flatnonzero(fractional_parts)
    draws = rng.random(len(candidates))
    probs = fractional_parts[candidates]
    order = candidates[np.argsort(draws * (1 - probs) / (probs * (1 - draws)))]
    selected[order[np.cumsum(lengths[order]) <= budget - lengths @ selected]] += 1
    return selected


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack as a 0/1 knapsack over bundles of 1, 2, 4, ... same-length documents."""
    table_size = budget + min(budget, int(lengths.max(initial=0))) + 1
    reachable = np.zeros(table_size, bool)
    reachable[0] = True
    last_bundle = np.zeros(table_size, np.int32)
    bundles = _split_binary_bundles(np.minimum(counts, (table_size - 1) // lengths))
    for bundle_index in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        length_index, bundle_size = bundles[bundle_index]
        weight = int(lengths[length_index]) * bundle_size
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(counts)
    while total:
        length_index, bundle_size = bundles[last_bundle[total]]
        selected[length_index] += bundle_size
        total -= lengths[length_index] * bundle_size
    return selected


def _split_binary_bundles(counts: np.ndarray) -> list[tuple[int, int]]:
    bundles = []
    for length_index, remaining in enumerate(counts.tolist()):
        bundle_size = 1
        while remaining > 0:
            bundles.append((length_index, min(bundle_size, remaining)))
            remaining = remaining - bundle_size
            bundle_size = 2 * bundle_size
    return bundles
