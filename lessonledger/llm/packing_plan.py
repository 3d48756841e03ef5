"""Compute sequence packing patterns and their repeat counts from a length histogram.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Runtime and
plan size depend on the context window, not on the number of documents.
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets per window to limit the number of combinations.
_STEPS = 256
# Short pieces are cheap to pack afterwards, so their residuals get a lower weight.
_MIN_WEIGHT = 0.1


class Slot(NamedTuple):
    """An assignment of pieces ranked ``first`` to ``last`` by length to consecutive sequences."""

    first: int
    last: int
    first_sequence: int
    per_sequence: int


def plan_slots(histogram: np.ndarray, max_depth: int = 3) -> list[Slot]:
    """Plan slots for all pieces. ``histogram[n]`` counts pieces of length ``n``, up to the window.

    Pieces are ranked by ascending length. Each pattern combines up to ``max_depth`` lengths that
    fill a window, and the patterns' repeat counts are fitted to the histogram. Pieces left over
    after rounding are packed greedily.
    """
    window = len(histogram) - 1
    num_buckets = min(_STEPS, window)
    bucket_by_length = -(-np.arange(window + 1) * num_buckets // window)
    rank_ends = np.cumsum(histogram)
    bucket_counts = np.zeros(num_buckets + 1, np.int64)
    np.add.at(bucket_counts, bucket_by_length, histogram)

    # Patterns take the longest pieces in each bucket first, as these need the least padding.
    bucket_ends = np.cumsum(bucket_counts)
    fitted_slots, num_sequences = _assign_slots(
        _fit_patterns(bucket_counts, max_depth), bucket_ends, 0
    )
    remaining_ends = np.clip(
        bucket_ends[bucket_by_length], rank_ends - histogram, rank_ends
    )
    greedy_slots, _ = _assign_slots(
        _generate_greedy_patterns(remaining_ends - (rank_ends - histogram)),
        remaining_ends,
        num_sequences,
    )
    return fitted_slots + greedy_slots


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``||matrix @ x - target||``.

    Uses the Lawson-Hanson active-set method, which yields at most one positive entry per matrix
    row, so rounding the solution introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    active = np.empty(0, int)
    tolerance = 1e-9 * max(np.abs(target).max(), 1)
    for _ in range(4 * len(target)):
        gradient = (target - matrix[:, active] @ solution[active]) @ matrix
        gradient[active] = 0
        if gradient.max() <= tolerance:
            break
        active = np.append(active, gradient.argmax())
        while len(active):
            columns = matrix[:, active]
            current = solution[active]
            gram = columns.T @ columns + 1e-12 * np.eye(len(active))
            unconstrained = np.linalg.solve(gram, columns.T @ target)
            if unconstrained.min() >= 0:
                solution[active] = unconstrained
                break
            # Move towards the unconstrained optimum until the first entry reaches zero.
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = current[infeasible] / (
                current[infeasible] - unconstrained[infeasible]
            )
            solution[active] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[active[infeasible[step_sizes.argmin()]]] = 0
            active = active[solution[active] > 0]
    return solution


def _enumerate_length_combinations(
    total: int, max_depth: int, min_length: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every non-decreasing tuple of at most ``max_depth`` lengths that sums to ``total``."""
    yield (total,)
    if max_depth > 1:
        for first in range(min_length, total // 2 + 1):
            for rest in _enumerate_length_combinations(
                total - first, max_depth - 1, first
            ):
                yield (first, *rest)


def _fit_patterns(counts: np.ndarray, max_depth: int) -> Iterator[tuple[Counter, int]]:
    """Yield fitted patterns with their rounded repeat counts, capped by the available pieces."""
    combinations = _enumerate_length_combinations(len(counts) - 1, max_depth)
    patterns = [
        Counter(lengths) for lengths in combinations if counts[list(lengths)].all()
    ]
    if not patterns:
        return
    packing_matrix = np.zeros((len(counts), len(patterns)), order="F")
    for column, pattern in enumerate(patterns):
        packing_matrix[list(pattern), column] = list(pattern.values())
    weights = np.linspace(_MIN_WEIGHT, 1, len(counts))
    fitted_repeats = nonnegative_least_squares(
        packing_matrix * weights[:, None], counts * weights
    )
    remaining = counts.tolist()
    for column in np.argsort(-fitted_repeats, kind="stable"):
        pattern = patterns[column]
        if repeats := _consume_pieces(
            remaining, pattern, round(fitted_repeats[column])
        ):
            yield pattern, repeats


def _generate_greedy_patterns(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield longest-first greedy patterns, each repeated as often as the remaining pieces allow."""
    remaining = histogram.tolist()
    lengths = np.flatnonzero(histogram).tolist()
    while lengths:
        pattern = Counter()
        capacity = len(histogram) - 1
        index = len(lengths)
        while (index := bisect.bisect_right(lengths, capacity, hi=index) - 1) >= 0:
            length = lengths[index]
            pattern[length] = min(remaining[length], capacity // length)
            capacity -= length * pattern[length]
        yield pattern, _consume_pieces(remaining, pattern, math.inf)
        for length in pattern:
            if not remaining[length]:
                lengths.remove(length)


def _consume_pieces(remaining: list[int], pattern: Counter, max_repeats: float) -> int:
    """Deduct the pattern from ``remaining`` up to ``max_repeats`` times and return that count."""
    repeats = min(
        max_repeats,
        *(
            remaining[length] // per_sequence
            for length, per_sequence in pattern.items()
        ),
    )
    for length, per_sequence in pattern.items():
        remaining[length] -= per_sequence * repeats
    return repeats


def _assign_slots(
    patterns, rank_ends: np.ndarray, sequence_id: int
) -> tuple[list[Slot], int]:
    """Assign rank ranges to sequences from ``sequence_id`` on; return the slots and the next id.

    Ranks are allocated downwards from each length's entry in ``rank_ends``, which is decremented
    in place.
    """
    slots = []
    for pattern, repeats in patterns:
        for length, per_sequence in pattern.items():
            end = int(rank_ends[length])
            slots.append(
                Slot(end - per_sequence * repeats, end - 1, sequence_id, per_sequence)
            )
            rank_ends[length] -= per_sequence * repeats
        sequence_id += repeats
    return slots, sequence_id
