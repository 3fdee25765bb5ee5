"""Compute a sequence packing plan using only the histogram of chunk lengths.

Lengths are rounded up into at most ``LENGTH_CLASSES`` classes. The planner enumerates packing
patterns (combinations of a few classes that fill a window exactly), then uses non-negative least
squares to find the repeat counts that best match the histogram. The counts are rounded, and leftover
chunks are packed with best-fit decreasing. Time and memory depend on window size, not corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np

LENGTH_CLASSES = 512

# The solver stops once no pattern would reduce the residual by more than this many chunks.
_TOLERANCE = 0.05
_STEPS_PER_CLASS = 6


class PlacementRun(NamedTuple):
    """Equal-length chunks placed at the same offset in consecutive sequences.

    Attributes:
        copies: The number of chunks per sequence, stored contiguously from ``offset``.
        solved: True if the solver placed the chunks, false if the greedy pass did.
    """

    length: int
    first_sequence: int
    sequences: int
    copies: int
    offset: int
    solved: bool


class _SequenceBatch(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_sequences(histogram: Mapping[int, int], window: int) -> list[PlacementRun]:
    """Assign all chunks in a length histogram to sequences numbered from 0."""
    class_width = -(-window // LENGTH_CLASSES)
    allocator = _SequenceAllocator(histogram, window, class_width)
    classes, copies = combinations(window // class_width)
    demand = np.array(
        [allocator.in_class(size) for size in range(window // class_width + 1)], float
    )
    repeats = solve_repeats(classes, copies, demand)

    selected = np.flatnonzero(repeats)
    patterns = [
        [(int(a), int(b)) for a, b in zip(classes[i], copies[i]) if b] for i in selected
    ]
    fractional_parts, integer_parts = np.modf(repeats[selected] + 1e-6)
    for pattern, count in zip(patterns, integer_parts):
        allocator.repeat(pattern, int(count))
    for index in np.argsort(-fractional_parts, kind="stable"):
        if all(
            allocator.in_class(size) >= required for size, required in patterns[index]
        ):
            allocator.repeat(patterns[index], 1)
    allocator.pack_residue()
    return allocator.runs


@cache
def combinations(total: int) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate the packing patterns that sum to ``total``.

    A pattern uses either three distinct sizes once each, or one or two sizes any number of times.

    Returns:
        Two arrays: the sizes in descending order and the count of each size. Both have one row per
        pattern, zero-padded to three columns.
    """
    divisors: list[list[int]] = [[] for _ in range(total + 1)]
    for size in range(1, total + 1):
        for multiple in range(size, total + 1, size):
            divisors[multiple].append(size)
    patterns = [(size, 0, 0, total // size, 0, 0) for size in divisors[total]]
    for part in range(1, total):
        remainder = total - part
        pairs = ((a, b) for a in divisors[part] for b in divisors[remainder] if a > b)
        patterns += [(a, b, 0, part // a, remainder // b, 0) for a, b in pairs]
        patterns += [
            (part, b, remainder - b, 1, 1, 1)
            for b in range(remainder // 2 + 1, min(part, remainder))
        ]
    table = np.array(patterns)
    return table[:, :3].copy(), table[:, 3:].astype(float)


def solve_repeats(
    classes: np.ndarray, copies: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative pattern repeat counts that best match the per-class ``demand``.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are classes,
    so rounding error stays small. The inverse Gram matrix of the active patterns is updated
    incrementally rather than recomputed.
    """
    norms = np.linalg.norm(copies, axis=1)
    weights = copies / norms[:, None]
    active, coeffs, gram_inverse = np.zeros(0, int), np.zeros(0), np.zeros((0, 0))

    def compute_supply(rows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        contributions = weights[rows] * multipliers[:, None]
        return np.bincount(classes[rows].ravel(), contributions.ravel(), len(demand))

    def dot_patterns(rows: np.ndarray | slice, vector: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", weights[rows], vector[classes[rows]])

    def apply_gram_inverse(vector: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", gram_inverse, vector)

    for _ in range(_STEPS_PER_CLASS * len(demand)):
        gains = dot_patterns(slice(None), demand - compute_supply(active, coeffs))
        gains[active] = 0
        best = gains.argmax(keepdims=True)
        gram_column = dot_patterns(active, compute_supply(best, np.ones(1)))
        update_vector = np.append(apply_gram_inverse(gram_column), -1)
        schur_complement = 1 - gram_column @ update_vector[:-1]
        if (
            gains[best] <= max(_TOLERANCE, 1e-9 * demand.max())
            or schur_complement < 1e-10
        ):
            break
        gram_inverse = np.pad(gram_inverse, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, best)
        coeffs = np.append(coeffs, 0)

        while True:
            step = apply_gram_inverse(
                dot_patterns(active, demand - compute_supply(active, coeffs))
            )
            infeasible = np.flatnonzero(coeffs + step < 0)
            if not infeasible.size:
                coeffs += step
                break
            step_limits = coeffs[infeasible] / -step[infeasible]
            drop_index = infeasible[step_limits.argmin()]
            gram_inverse -= np.outer(
                gram_inverse[drop_index],
                gram_inverse[drop_index] / gram_inverse[drop_index, drop_index],
            )
            gram_inverse = np.delete(
                np.delete(gram_inverse, drop_index, 0), drop_index, 1
            )
            coeffs = np.delete(
                np.maximum(coeffs + step_limits.min() * step, 0), drop_index
            )
            active = np.delete(active, drop_index)

    repeats = np.zeros(len(classes))
    repeats[active] = coeffs / norms[active]
    return repeats


class _SequenceAllocator:
    """Allocates chunks by exact length to one batch of sequences at a time."""

    def __init__(
        self, histogram: Mapping[int, int], window: int, class_width: int
    ) -> None:
        self.runs: list[PlacementRun] = []
        self._left = [histogram.get(length, 0) for length in range(window + 1)]
        self._window = window
        self._grain = class_width
        self._sequences = 0
        self._open: list[_SequenceBatch] = []

    def in_class(self, size: int) -> int:
        """Return the number of unallocated chunks in a length class."""
        return sum(self._left[length] for length in self._lengths(size))

    def repeat(self, pattern: list[tuple[int, int]], repeats: int) -> None:
        """Fill up to ``repeats`` new sequences with a pattern.

        Slots stay unfilled if their length class runs out of chunks.
        """
        repeats = min(
            repeats, max(self.in_class(size) // copies for size, copies in pattern)
        )
        batches = [self._start(repeats)] if repeats else []
        for size, copies in pattern:
            requests = [(batch, copies) for batch in batches]
            for length in self._lengths(size):
                requests = [
                    sub_request
                    for request in requests
                    for sub_request in self._deal(*request, length, True)
                ]
            batches = [batch for batch, _ in requests]
        self._open += batches

    def pack_residue(self) -> None:
        """Pack the remaining chunks using best-fit decreasing."""
        self._open.sort()
        for length in range(self._window, 0, -1):
            while remaining := self._left[length]:
                if (index := bisect_left(self._open, (length,))) < len(self._open):
                    batch = self._open.pop(index)
                else:
                    batch = self._start(-(-remaining // (self._window // length)))
                for sub_batch, _ in self._deal(
                    batch, batch.room // length, length, False
                ):
                    insort(self._open, sub_batch)

    def _deal(
        self, batch: _SequenceBatch, requested: int, length: int, solved: bool
    ) -> list[tuple[_SequenceBatch, int]]:
        """Allocate ``requested`` chunks of ``length`` to each sequence until none remain.

        Returns:
            The resulting sub-batches, each with the number of chunks still needed per sequence.
        """
        if not requested or not self._left[length]:
            return [(batch, requested)]
        allocated = min(self._left[length], batch.count * requested)
        self._left[length] -= allocated
        full_count, remainder = divmod(allocated, requested)
        allocations = (
            (full_count, requested),
            (min(remainder, 1), remainder),
            (batch.count - full_count - min(remainder, 1), 0),
        )
        sub_batches = []
        first_sequence = batch.first
        offset = self._window - batch.room
        for count, copies in allocations:
            if count:
                sub_batches.append(
                    (
                        _SequenceBatch(
                            batch.room - copies * length, first_sequence, count
                        ),
                        requested - copies,
                    )
                )
                if copies:
                    self.runs.append(
                        PlacementRun(
                            length, first_sequence, count, copies, offset, solved
                        )
                    )
            first_sequence += count
        return sub_batches

    def _start(self, count: int) -> _SequenceBatch:
        self._sequences += count
        return _SequenceBatch(self._window, self._sequences - count, count)

    def _lengths(self, size: int) -> range:
        return range(size * self._grain, max(size - 1, 0) * self._grain, -1)
