"""Choose sequence packing patterns from a histogram of piece lengths.

A pattern is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory) minimizes the number of pattern copies needed to cover the demand for every
length. Its size depends only on the capacity, so solve time is independent of corpus size.
"""

from collections import Counter
from itertools import chain

import numpy as np

Pattern = tuple[int, ...]

# Geometric annealing schedule, with one temperature per pattern pricing round.
_TEMPERATURES = np.geomspace(0.03, 0.0002, 30)
_UPDATES_PER_PRICING = 60
_NEGLIGIBLE_SHARE = 0.01


def choose_patterns(demand: dict[int, int], capacity: int) -> dict[Pattern, int]:
    """Return patterns and their copy counts, covering every piece in `demand` exactly once.

    The LP solution is rounded down, then each pattern gets one extra copy in descending order of
    its fractional part while enough pieces remain. Leftover pieces are packed by best fit.
    """
    remaining, selected = Counter(demand), Counter()
    lp_solution = solve_relaxation(demand, capacity)
    rounded_down = [(pattern, int(copies)) for pattern, copies in lp_solution.items()]
    by_fraction = sorted(lp_solution, key=lambda pattern: -(lp_solution[pattern] % 1))
    for pattern, target in [*rounded_down, *((pattern, 1) for pattern in by_fraction)]:
        counts = Counter(pattern)
        if copies := min(
            target, *(remaining[length] // count for length, count in counts.items())
        ):
            selected[pattern] += copies
            remaining.subtract(
                {length: copies * count for length, count in counts.items()}
            )
    return best_fit(+remaining, capacity, selected)


def solve_relaxation(demand: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """Approximate the LP relaxation by multiplicative weights, returning fractional copy counts.

    Each length has weight exp(price / temperature), and each pattern is used in proportion to the
    product of its pieces' weights. Every update multiplies a weight by a power of demand / supply.
    Between rounds, a knapsack step finds the most valuable patterns at the current prices. As the
    temperature decreases, prices approach the dual solution and copy counts approach the primal.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand))
    required = np.array([demand[length] for length in lengths], float)
    scale = required.mean()
    prices, solution = lengths / capacity, {}
    for temperature in _TEMPERATURES:
        patterns = sorted({*solution, *best_patterns(lengths, prices, capacity)})
        sizes = np.array([len(pattern) for pattern in patterns])
        pattern_idx = np.repeat(np.arange(len(patterns)), sizes)
        length_idx = np.searchsorted(lengths, list(chain(*patterns)))
        # The exponents of a pattern's pieces sum to at most 1, so updates cannot overshoot.
        max_pattern_size = np.ones(len(lengths))
        np.maximum.at(max_pattern_size, length_idx, sizes[pattern_idx].astype(float))
        exponent = (lengths / capacity + 1 / max_pattern_size) / 2
        for _ in range(_UPDATES_PER_PRICING):
            gain = (np.bincount(pattern_idx, prices[length_idx]) - 1) / temperature
            copies = scale * np.exp(np.clip(gain, -100, 100))
            supply = np.bincount(length_idx, copies[pattern_idx], len(lengths))
            prices = np.maximum(
                prices + temperature * exponent * np.log(required / supply), 0
            )
        is_active = (
            np.bincount(pattern_idx, copies[pattern_idx] / required[length_idx])
            > _NEGLIGIBLE_SHARE
        )
        solution = {
            patterns[index]: float(copies[index]) for index in np.flatnonzero(is_active)
        }
    return solution


def best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> list[Pattern]:
    """Find the most valuable pattern containing each length by solving an unbounded knapsack.

    `lengths` must be sorted in ascending order.
    """
    # Add a tiny per-token bonus to break price ties in favor of the fuller pattern.
    item_values = prices + lengths * 1e-9
    best_values = np.zeros(capacity + 1)
    patterns = [()] * (capacity + 1)
    for space in range(lengths[0], capacity + 1):
        feasible = lengths[: np.searchsorted(lengths, space, "right")]
        values = item_values[: len(feasible)] + best_values[space - feasible]
        length = int(feasible[values.argmax()])
        best_values[space], patterns[space] = values.max(), (
            length,
            *patterns[space - length],
        )
    return [
        _pattern(length, *patterns[capacity - length]) for length in lengths.tolist()
    ]


def best_fit(
    demand: dict[int, int],
    capacity: int,
    initial_patterns: dict[Pattern, int] | None = None,
) -> dict[Pattern, int]:
    """Pack pieces using best-fit decreasing, placing pieces of equal length in bulk."""
    by_space = [Counter() for _ in range(capacity + 1)]
    for pattern, copies in (initial_patterns or {}).items():
        by_space[capacity - sum(pattern)][pattern] += copies
    by_space[capacity][()] = sum(demand.values())
    for length, remaining in sorted(demand.items(), reverse=True):
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if by_space[space]
            )
            pattern, available = by_space[space].popitem()
            per_sequence = min(space // length, remaining)
            copies = min(available, remaining // per_sequence)
            if copies < available:
                by_space[space][pattern] = available - copies
            by_space[space - per_sequence * length][
                _pattern(*pattern, *[length] * per_sequence)
            ] += copies
            remaining -= copies * per_sequence
    return dict(sorted(chain(*(patterns.items() for patterns in by_space[:capacity]))))


def _pattern(*lengths: int) -> Pattern:
    return tuple(sorted(lengths, reverse=True))
