"""Plan sequence packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

Identically packed sequences are stored as one ``PackingLayout`` with a count. The plan's size and cost therefore
depend on the capacity and the number of groups, not on the number of pieces.
"""

import logging
import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from operator import attrgetter
from typing import Self

import numpy as np

logger = logging.getLogger(__name__)

# The configuration search discretizes each sequence into at most this many steps. For longer sequences, this
# over-allocates up to one step per large piece, which small pieces can still fill.
_GRID_STEPS = 2048
# Relative optimality gap at which the configuration search stops.
_TOLERANCE = 2e-4
_MAX_PIVOTS_PER_SIZE = 30

# A group's unassigned pieces as (length, count) pairs, longest first.
PieceQueue = deque[tuple[int, int]]


@dataclass(frozen=True)
class PackingLayout:
    """A layout shared by ``count`` sequences: ``parts`` as (length, piece count) pairs, plus ``free`` unused tokens."""

    count: int
    free: int
    parts: tuple[tuple[int, int], ...] = ()

    def extended(self, count: int, length: int, n_pieces: int = 1) -> Self:
        return replace(
            self,
            count=count,
            free=self.free - length * n_pieces,
            parts=(*self.parts, (length, n_pieces)),
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_length: int
) -> list[PackingLayout]:
    """Return layouts that pack exactly the pieces in ``histogram``, a map from length (1 to ``capacity``) to count."""
    large_pieces = {
        length: count
        for length, count in histogram.items()
        if small_length < length < capacity
    }
    groups = _build_linear_groups(large_pieces, n_groups)
    demands = np.array(
        [sum(count for _, count in group) for group in groups.values()], float
    )

    layouts = []
    for configuration, count in _solve_cutting_stock(
        np.array(list(groups), int), demands, capacity
    ):
        new_layouts = [PackingLayout(count, capacity)]
        for group, n_pieces in zip(groups.values(), configuration):
            for _ in range(n_pieces):
                new_layouts = [
                    updated
                    for layout in new_layouts
                    for updated in _assign_group_pieces(layout, group)
                ]
        layouts += new_layouts

    # Pack the small and full-length pieces, plus the few large ones left by rounding down the configuration counts.
    unassigned = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_pieces
        }
    )
    for group in groups.values():
        for length, count in group:
            unassigned[length] += count
    return _pack_best_fit_decreasing(layouts, unassigned, capacity)


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, PieceQueue]:
    """Partition pieces, longest first, into equal-count groups keyed by maximum length, merging on duplicate keys."""
    group_size = math.ceil(sum(histogram.values()) / n_groups)
    groups, free_slots = defaultdict(deque), 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                max_length, free_slots = length, group_size
            n_assigned = min(count, free_slots)
            groups[max_length].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing configurations for these sizes, each with its sequence count rounded down.

    Solves the cutting-stock linear program by column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return
    grid_step = math.ceil(capacity / _GRID_STEPS)
    grid_capacity = capacity // grid_step
    sizes = np.minimum(-(-sizes // grid_step), grid_capacity)
    basis = np.diag(grid_capacity // sizes)
    basis_inv = np.diag(1 / (grid_capacity // sizes))
    for _ in range(_MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inv.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, grid_capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inv @ entering
        candidate_rows = np.flatnonzero(direction > 1e-9)
        leaving = candidate_rows[
            np.argmin((basis_inv @ demands)[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving], basis[:, leaving] = pivot_row, entering
    else:
        logger.warning(
            "The search for configurations stopped short of the best; the plan may use more sequences"
        )
    for configuration, count in zip(
        basis.T.tolist(), np.floor(basis_inv @ demands + 1e-6).tolist()
    ):
        if count >= 1:
            yield configuration, int(count)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the item count for each size.

    Capacities that differ by less than the smallest size are independent, so they are computed in one batch.
    """
    # Negative capacities wrap around to the -inf padding, which marks them as infeasible.
    best_value = np.concatenate((np.zeros(capacity + 1), np.full(capacity, -np.inf)))
    last_added = np.zeros(capacity + 1, int)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        values = best_value[capacities[:, None] - sizes] + prices
        last_added[capacities], best_value[capacities] = values.argmax(
            axis=1
        ), np.maximum(values.max(axis=1), 0)
    configuration = np.zeros(len(sizes), int)
    while best_value[capacity] > 0:
        configuration[last_added[capacity]] += 1
        capacity -= sizes[last_added[capacity]]
    return configuration


def _assign_group_pieces(
    layout: PackingLayout, group: PieceQueue
) -> Iterator[PackingLayout]:
    """Assign one piece from the group, at its actual length, to each sequence in the layout until none remain."""
    n_remaining = layout.count
    while n_remaining and group:
        length, count = group.popleft()
        n_assigned = min(count, n_remaining)
        if n_assigned < count:
            group.appendleft((length, count - n_assigned))
        n_remaining -= n_assigned
        yield layout.extended(n_assigned, length)
    if n_remaining:
        yield replace(layout, count=n_remaining)


def _pack_best_fit_decreasing(
    layouts: list[PackingLayout], histogram: Mapping[int, int], capacity: int
) -> list[PackingLayout]:
    """Assign each piece, longest first, to the fullest sequence that can hold it, or to a new sequence."""
    by_free = attrgetter("free")
    layouts = sorted(
        [*layouts, PackingLayout(sum(histogram.values()), capacity)], key=by_free
    )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            layout = layouts.pop(bisect_left(layouts, length, key=by_free))
            n_pieces = min(layout.free // length, count)
            n_sequences = min(layout.count, count // n_pieces)
            insort(layouts, layout.extended(n_sequences, length, n_pieces), key=by_free)
            if n_sequences < layout.count:
                insort(
                    layouts,
                    replace(layout, count=layout.count - n_sequences),
                    key=by_free,
                )
            count -= n_sequences * n_pieces
    return [layout for layout in layouts if layout.parts]
