"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

1. Split the large pieces by length into equal-count groups, rounding up to each group's maximum.
2. Solve a linear program for how often to use each configuration of these few rounded sizes.
3. Replace the rounded sizes with actual pieces, which leaves some free space in each sequence.
4. Place all remaining pieces by best-fit decreasing: longest first, in the fullest sequence they fit.

Sequences with the same layout are processed as one batch. Time and memory therefore depend on the
capacity rather than on the number of pieces.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TOLERANCE = 1e-9
# Small enough that a batch's candidate values (one per size and capacity) fit in the CPU cache.
_CAPACITY_BATCH_SIZE = 512


class SlotRange(NamedTuple):
    """Placement of ``count`` pieces of the same ``length``, starting at rank ``first_rank``.

    The pieces fill consecutive sequences starting at ``first_sequence``. Each sequence holds
    ``per_sequence`` adjacent pieces starting at ``first_offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    first_offset: int
    per_sequence: int


class _Batch(NamedTuple):
    room: int
    first: int
    count: int


class PackingPlan:
    """An assignment of all pieces to ``slots`` in ``n_sequences`` sequences.

    ``counts[n]`` is the number of pieces of length n, and the last index is the capacity. Pieces
    longer than ``small`` are considered large and are divided into ``groups`` groups.
    """

    def __init__(self, counts: np.ndarray, small: int, groups: int) -> None:
        self.slots: list[SlotRange] = []
        self.n_sequences = 0
        self._capacity = len(counts) - 1
        self._counts = counts.tolist()
        self._left = counts.tolist()
        self._batches: list[_Batch] = []

        groups_by_size = build_linear_groups(counts[: self._capacity], small, groups)
        sizes = np.array(list(groups_by_size), np.int64)
        demand = np.array(
            [sum(length_counts.values()) for length_counts in groups_by_size.values()],
            np.int64,
        )
        for configuration, usage_count in choose_configurations(
            sizes, demand, self._capacity
        ):
            batches = [self._open(usage_count)]
            for size in np.repeat(sizes, configuration).tolist():
                batches = [
                    sub_batch
                    for batch in batches
                    for sub_batch in self._deal(batch, groups_by_size[size])
                ]
            self._batches += batches
        self._batches.sort()
        for length in range(self._capacity, 0, -1):
            while self._left[length]:
                self._best_fit(length)

    def _open(self, count: int) -> _Batch:
        self.n_sequences += count
        return _Batch(self._capacity, self.n_sequences - count, count)

    def _put(
        self, batch: _Batch, length: int, count: int, per_sequence: int
    ) -> tuple[_Batch, _Batch]:
        """Add ``per_sequence`` pieces to each of the first ``count`` sequences of ``batch``.

        Return the updated sequences and the remaining sequences as two batches.
        """
        rank = self._counts[length] - self._left[length]
        offset = self._capacity - batch.room
        self.slots.append(
            SlotRange(
                length, rank, count * per_sequence, batch.first, offset, per_sequence
            )
        )
        self._left[length] -= count * per_sequence
        filled = _Batch(batch.room - length * per_sequence, batch.first, count)
        return filled, _Batch(batch.room, batch.first + count, batch.count - count)

    def _deal(self, batch: _Batch, group: dict[int, int]) -> list[_Batch]:
        """Assign one piece from ``group`` to each sequence, removing it from the group in place."""
        sub_batches = []
        while batch.count:
            length = next(iter(group))
            filled, batch = self._put(batch, length, min(group[length], batch.count), 1)
            sub_batches.append(filled)
            group[length] -= filled.count
            if not group[length]:
                del group[length]
        return sub_batches

    def _best_fit(self, length: int) -> None:
        """Fill the best-fitting batch. A sequence remains the best fit until no more pieces fit."""
        idx = bisect_left(self._batches, (length,))
        free_space = (
            self._batches[idx].room if idx < len(self._batches) else self._capacity
        )
        per_sequence = min(free_space // length, self._left[length])
        sequences_needed = self._left[length] // per_sequence
        batch = (
            self._batches.pop(idx)
            if idx < len(self._batches)
            else self._open(sequences_needed)
        )
        for sub_batch in self._put(
            batch, length, min(sequences_needed, batch.count), per_sequence
        ):
            if sub_batch.count:
                insort(self._batches, sub_batch)


def plan_packing(
    counts: np.ndarray, groups: int, small_divisors: tuple[int, ...]
) -> PackingPlan:
    """Try each small-piece threshold ``capacity // divisor``; return the plan with fewest sequences."""
    plans = (
        PackingPlan(counts, (len(counts) - 1) // divisor, groups)
        for divisor in small_divisors
    )
    return min(plans, key=lambda plan: plan.n_sequences)


def build_linear_groups(
    counts: np.ndarray, small: int, groups: int
) -> dict[int, dict[int, int]]:
    """Map each rounded size, in descending order, to its piece counts by actual length."""
    per_group = -(-int(counts[small + 1 :].sum()) // groups)
    groups_by_size, size, free_slots = {}, 0, 0
    for length in range(len(counts) - 1, small, -1):
        count = int(counts[length])
        if n_added := min(count, free_slots):
            groups_by_size[size][length] = n_added
            free_slots -= n_added
        if remaining := count - n_added:
            size, free_slots, groups_by_size[length] = (
                length,
                -remaining % per_group,
                {length: remaining},
            )
    return groups_by_size


def choose_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return configurations (counts per size) and usage counts covering nearly all of ``demand``.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961), stopping once the
    dual prices prove that less than half a sequence can be saved. Usage counts are then rounded
    down, which leaves less than one sequence per size for the best-fit step.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Randomly perturb the demand to avoid degenerate ties, on which the simplex method can cycle.
    usage = basis_inverse @ (
        demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        candidates = _find_max_value_configurations(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        values = candidates @ basis_inverse.sum(axis=0)
        if values.max() <= 1 + _TOLERANCE or usage.sum() * (1 - 1 / values.max()) < 0.5:
            break
        while values.max() > 1 + _TOLERANCE:
            entering = candidates[values.argmax()]
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            row = eligible_rows[
                np.argmin(usage[eligible_rows] / direction[eligible_rows])
            ]
            pivot = basis_inverse[row] / direction[row]
            amount = usage[row] / direction[row]
            basis_inverse -= np.outer(direction, pivot)
            usage = np.maximum(usage - amount * direction, 0)
            basis_inverse[row], usage[row], basis[row] = pivot, amount, entering
            values -= (values.max() - 1) * (candidates @ pivot)

    selected, remaining_demand = [], demand.copy()
    for configuration, amount in zip(basis, usage, strict=True):
        is_used = configuration > 0
        if usage_count := min(
            int(amount),
            int((remaining_demand[is_used] // configuration[is_used]).min()),
        ):
            selected.append((configuration, usage_count))
            remaining_demand -= usage_count * configuration
    return selected


def _find_max_value_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration containing it (unbounded knapsack)."""
    # Sizes are in descending order. A size priced no higher than a smaller one is dominated.
    max_smaller_price = np.maximum.accumulate(np.append(prices, 0)[::-1])[-2::-1]
    undominated = np.flatnonzero(prices > max_smaller_price)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    values = _compute_knapsack_values(
        sizes[undominated], prices[undominated], capacity, int(free_space.max())
    )
    while len(active := np.flatnonzero(values[free_space] > 0)):
        candidate_values = (
            values[free_space[active, None] - sizes[undominated]] + prices[undominated]
        )
        best_idx = undominated[candidate_values.argmax(axis=1)]
        configurations[active, best_idx] += 1
        free_space[active] -= sizes[best_idx]
    return configurations


def _compute_knapsack_values(
    sizes: np.ndarray, prices: np.ndarray, capacity: int, max_space: int
) -> np.ndarray:
    """Return the optimal value for each free space up to ``max_space``; negative indices give -inf."""
    min_size = int(sizes.min(initial=capacity))
    step = min(min_size, _CAPACITY_BATCH_SIZE)
    values = np.concatenate(
        [np.full(capacity, -np.inf), np.zeros(max_space + 1 + step)]
    )
    windows = sliding_window_view(values, step)
    for free_space in range(min_size, max_space + 1, step):
        fits = sizes < free_space + step
        idx = capacity + free_space
        candidate_values = windows[idx - sizes[fits]]
        candidate_values += prices[fits, None]
        values[idx : idx + step] = candidate_values.max(axis=0)
    return np.roll(values, -capacity)
