"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed from a length histogram.

The number of distinct lengths is bounded by the sequence capacity, so plan size is independent of corpus size.
"""

import logging
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

MAX_PRICING_ROUNDS = 200
_TOLERANCE = 1e-4


class Layout(NamedTuple):
    """A packing pattern: ordered (length, piece count) pairs and the number of sequences that use them."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    small_piece_ratio: float,
    num_groups: int,
    max_pricing_rounds: int = MAX_PRICING_ROUNDS,
) -> list[Layout]:
    """Compute layouts with exactly one slot for each piece in ``histogram``, which maps lengths to piece counts.

    Lengths above ``small_piece_ratio`` of the capacity are rounded up within ``num_groups`` groups of equal
    cardinality. A linear program selects configurations of the rounded sizes, which are then replaced by actual
    lengths. Small pieces, and those left over from rounding down the LP solution, fill the remaining space by best fit.
    """
    large_counts = {
        length: count
        for length, count in sorted(histogram.items())
        if small_piece_ratio * capacity < length < capacity
    }
    groups_by_size = group_lengths_linearly(large_counts, num_groups)
    demands = {size: group.total() for size, group in groups_by_size.items()}
    layouts = [
        layout
        for num_sequences, sizes in solve_configurations(
            demands, capacity, max_pricing_rounds
        )
        for layout in _substitute_actual_lengths(
            num_sequences, [groups_by_size[size] for size in sizes]
        )
    ]
    ungrouped_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    return _pack_best_fit_decreasing(
        layouts, sum(groups_by_size.values(), ungrouped_counts), capacity
    )


def group_lengths_linearly(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, Counter]:
    """Split a histogram sorted by ascending length into groups of equal cardinality, keyed by their maximum length."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    groups: list[Counter] = [Counter() for _ in range(num_groups)]
    for (length, count), stop in zip(histogram.items(), accumulate(histogram.values())):
        for group in range((stop - count) // cardinality, -(-stop // cardinality)):
            groups[group][length] = min(stop, (group + 1) * cardinality) - max(
                stop - count, group * cardinality
            )
    groups_by_size: dict[int, Counter] = {}
    for group in filter(None, groups):
        groups_by_size.setdefault(max(group), Counter()).update(group)
    return groups_by_size


def solve_configurations(
    demands: Mapping[int, int], capacity: int, max_pricing_rounds: int
) -> list[tuple[int, list[int]]]:
    """Solve the configuration LP and return (sequence count, sizes) pairs, with the counts rounded down.

    Uses the simplex method with Gilmore-Gomory column generation. Every basis is a feasible packing.
    """
    if not demands:
        return []
    sizes = np.array(list(demands))
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ np.array(list(demands.values()), float)
    for _ in range(max_pricing_rounds):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _find_max_value_configurations(sizes, dual_prices, capacity)
        gains = np.append(dual_prices, 0)[candidates].sum(axis=1) - 1
        if gains.max() <= _TOLERANCE:
            break
        for candidate in candidates[np.argsort(-gains, kind="stable")]:
            items = candidate[candidate < len(sizes)]
            if (gain := dual_prices[items].sum() - 1) > _TOLERANCE:
                direction = basis_inverse[:, items].sum(axis=1)
                eligible_rows = np.flatnonzero(direction > 1e-7)
                leaving = eligible_rows[
                    np.argmin(
                        (solution[eligible_rows] + 1e-9) / direction[eligible_rows]
                    )
                ]
                pivot_row = basis_inverse[leaving] / direction[leaving]
                step_size = solution[leaving] / direction[leaving]
                nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
                basis_inverse[nonzero_rows] -= np.outer(
                    direction[nonzero_rows], pivot_row
                )
                solution = np.maximum(solution - direction * step_size, 0)
                basis_inverse[leaving], solution[leaving] = pivot_row, step_size
                basis[leaving] = np.bincount(items, minlength=len(sizes))
                dual_prices -= gain * pivot_row
    else:
        log.warning(
            "The packing plan may still be short of its optimum after %d rounds of pricing",
            max_pricing_rounds,
        )
    return [
        (int(num_sequences + 1e-6), np.repeat(sizes, counts).tolist())
        for num_sequences, counts in zip(solution, basis)
    ]


def _find_max_value_configurations(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, as indices into ``sizes`` padded with ``len(sizes)``."""
    sizes = np.append(sizes, 0)
    dual_prices = np.append(dual_prices, 0)
    capacity_after_item = np.arange(capacity - sizes[0] + 1)[:, None] - sizes
    best_values = np.zeros(len(capacity_after_item))
    choices = []
    for _ in range(capacity // sizes[0] - 1):
        candidate_values = (
            np.append(best_values, np.full(capacity, -np.inf))[capacity_after_item]
            + dual_prices
        )
        choices.append(candidate_values.argmax(axis=1))
        best_values = candidate_values.max(axis=1)
    selected = [np.arange(len(sizes) - 1)]
    free_space = capacity - sizes[:-1]
    for choice in reversed(choices):
        selected.append(choice[free_space])
        free_space = free_space - sizes[selected[-1]]
    return np.column_stack(selected)


def _substitute_actual_lengths(
    num_sequences: int, slot_groups: list[Counter]
) -> list[Layout]:
    """Fill each slot of a configuration with the longest actual lengths remaining in its group."""
    layouts = [Layout(num_sequences, ())]
    for group in slot_groups:
        next_layouts = []
        for num_unfilled, contents in layouts:
            for length in sorted(group, reverse=True):
                if num_assigned := min(num_unfilled, group[length]):
                    next_layouts.append(Layout(num_assigned, (*contents, (length, 1))))
                    group[length] -= num_assigned
                    num_unfilled -= num_assigned
            if num_unfilled:
                next_layouts.append(Layout(num_unfilled, contents))
        layouts = next_layouts
    return [layout for layout in layouts if layout.contents]


def _pack_best_fit_decreasing(
    layouts: list[Layout], piece_counts: Counter, capacity: int
) -> list[Layout]:
    """Add each piece, longest first, to the fullest sequence it fits in, processing one layout at a time."""
    layouts_by_free_space: list[list[Layout]] = [[] for _ in range(capacity + 1)]
    for layout in layouts:
        layouts_by_free_space[
            capacity - sum(length * count for length, count in layout.contents)
        ].append(layout)
    for length, count in sorted(piece_counts.items(), reverse=True):
        while count:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if layouts_by_free_space[free_space]
                ),
                capacity,
            )
            num_sequences, contents = (
                layouts_by_free_space[free_space].pop()
                if free_space < capacity
                else Layout(count, ())
            )
            per_sequence = min(free_space // length, count)
            num_used = min(num_sequences, count // per_sequence)
            layouts_by_free_space[free_space - per_sequence * length].append(
                Layout(num_used, (*contents, (length, per_sequence)))
            )
            if contents and num_used < num_sequences:
                layouts_by_free_space[free_space].append(
                    Layout(num_sequences - num_used, contents)
                )
            count -= num_used * per_sequence
    return [layout for bucket in layouts_by_free_space for layout in bucket]
