"""Bin packing over a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use each
configuration so as to meet the demand for every length with the fewest sequences. Its size depends only on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

Configuration = tuple[int, ...]


@dataclass(frozen=True)
class Schedule:
    """Hyperparameters for one run of the multiplicative weights method."""

    rate: float  # covering a length's full demand multiplies its price by exp(-rate)
    step: float  # maximum fraction of a length's demand covered in one iteration
    slack: (
        float  # maximum relative gap between a configuration's value and the best value
    )


# Low rates suit histograms that pack almost perfectly; high rates find the prices for those that do not.
SCHEDULES = (
    Schedule(0.01, 1 / 2, 0.003),
    Schedule(0.3, 1 / 8, 0.01),
    Schedule(2.0, 1 / 32, 0.03),
)


def solve(counts: np.ndarray, tolerance: float = 1e-3) -> dict[Configuration, float]:
    """Return a fractional solution for `counts[length]` pieces of each length, with capacity `len(counts) - 1`.

    Schedules are tried in order until the best solution is within `tolerance` of the dual lower bound.
    """
    solutions = []
    lower_bound = float(counts @ np.arange(len(counts))) / (len(counts) - 1)
    for schedule in SCHEDULES:
        amounts, dual_bound = _run_multiplicative_weights(counts, schedule)
        solutions.append(amounts)
        lower_bound = max(lower_bound, dual_bound)
        if sum(amounts.values()) <= lower_bound * (1 + tolerance) + 1:
            break
    return min(solutions, key=lambda amounts: sum(amounts.values()))


def _run_multiplicative_weights(
    counts: np.ndarray, schedule: Schedule
) -> tuple[dict[Configuration, float], float]:
    """Repeatedly add a small amount of the highest-priced configuration, then lower the prices of its lengths."""
    capacity = len(counts) - 1
    # Initial prices are slightly superlinear in length, so ties between full configurations favour longer pieces.
    prices = np.where(counts > 0, (np.arange(capacity + 1) / capacity) ** 1.02, -np.inf)
    demand = counts.tolist()
    uncovered = counts.tolist()
    amounts, dual_bound = defaultdict(float), 0.0
    while prices.max() > 0:
        table = knapsack_table(prices)
        dual_bound = max(dual_bound, float(counts @ np.maximum(prices, 0)) / table[-1])
        for configuration in _highest_price_configurations(
            prices, table, table[-1] * (1 - schedule.slack)
        ):
            usage = Counter(configuration).items()
            amount = min(
                min(uncovered[length], schedule.step * demand[length]) / count
                for length, count in usage
            )
            amounts[configuration] += amount
            for length, count in usage:
                uncovered[length] -= amount * count
                prices[length] *= math.exp(
                    -schedule.rate * amount * count / demand[length]
                )
                if uncovered[length] <= 1e-12 * demand[length]:
                    prices[length] = -np.inf
    return amounts, dual_bound


def _highest_price_configurations(
    prices: np.ndarray, table: np.ndarray, min_value: float
) -> Iterator[Configuration]:
    """For each length, longest first, yield the best configuration containing it until its value is below `min_value`.

    The caller lowers prices between yields. The table remains an upper bound, so it can be reused across iterations.
    """
    for length in np.flatnonzero(prices + table[::-1] >= min_value)[::-1].tolist():
        free_space = len(table) - 1 - length
        while prices[length] + table[free_space] >= min_value:
            lengths = [length, *trace_knapsack(prices, table, free_space)]
            if sum(prices[piece_length] for piece_length in lengths) < min_value:
                break
            yield tuple(sorted(lengths, reverse=True))


def knapsack_table(prices: np.ndarray) -> np.ndarray:
    """Build the unbounded knapsack table: the maximum total price for each size from 0 to the capacity."""
    table = np.zeros(len(prices))
    for length in np.flatnonzero(prices > 0).tolist():
        price = prices[length]
        if (
            price > table[length]
        ):  # Otherwise this length is dominated by shorter pieces.
            while length < len(table):
                np.maximum(table[length:], table[:-length] + price, out=table[length:])
                length, price = 2 * length, 2 * price
    return table


def trace_knapsack(prices: np.ndarray, table: np.ndarray, free_space: int) -> list[int]:
    """Backtrack from `free_space` and return the chosen lengths, refreshing the visited table entries in place."""
    lengths = []
    while free_space:
        values = prices[free_space:0:-1] + table[:free_space]
        remaining = int(values.argmax())
        table[free_space] = max(0.0, values[remaining])
        if values[remaining] <= 0:
            break
        lengths.append(free_space - remaining)
        free_space = remaining
    return lengths


def round_solution(
    amounts: dict[Configuration, float], counts: np.ndarray
) -> Counter[Configuration]:
    """Round a fractional solution to integer sequence counts that hold exactly the given pieces.

    Amounts are rounded down, then up wherever enough pieces remain, longest pieces first. Leftover pieces are
    placed by best-fit decreasing. The fractional solution is only near-optimal, so sequences of short pieces, and
    then sequences with free space, are repacked if that reduces the sequence count.
    """
    remaining, sequences = counts.tolist(), Counter()
    configurations = sorted(amounts, reverse=True)
    for round_fn in (math.floor, math.ceil):
        for configuration in configurations:
            available = min(
                remaining[length] // count
                for length, count in Counter(configuration).items()
            )
            copies = min(
                round_fn(amounts[configuration]) - sequences[configuration], available
            )
            sequences[configuration] += copies
            for length in configuration:
                remaining[length] -= copies
    sequences = best_fit_decreasing(+sequences, remaining)
    capacity = len(counts) - 1
    sequences = _repack(sequences, capacity, lambda lengths: 2 * lengths[0] <= capacity)
    return _repack(sequences, capacity, lambda lengths: sum(lengths) < capacity)


def _repack(
    sequences: Counter[Configuration],
    capacity: int,
    should_repack: Callable[[Configuration], bool],
) -> Counter[Configuration]:
    to_repack = Counter(
        {
            lengths: copies
            for lengths, copies in sequences.items()
            if should_repack(lengths)
        }
    )
    counts = [0] * (capacity + 1)
    for lengths, copies in to_repack.items():
        for length in lengths:
            counts[length] += copies
    return min(
        sequences, best_fit_decreasing(sequences - to_repack, counts), key=Counter.total
    )


def best_fit_decreasing(
    sequences: Counter[Configuration], counts: list[int]
) -> Counter[Configuration]:
    """Add each piece, longest first, to the fullest sequence it fits in. Identical sequences are updated in bulk."""
    capacity = len(counts) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, copies)
        for lengths, copies in sequences.items()
    )
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            idx = bisect.bisect_left(groups, (length,))
            free_space, lengths, copies = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(copies, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            bisect.insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and copies > num_filled:
                bisect.insort(groups, (free_space, lengths, copies - num_filled))
    packed = Counter()
    for _, lengths, copies in groups:
        packed[tuple(sorted(lengths, reverse=True))] += copies
    return packed
