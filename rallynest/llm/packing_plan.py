"""Sequence packing plans computed from a histogram of piece lengths.

Uses non-negative least-squares histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). Runtime and plan size depend on the window size, not on the number of pieces.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-11


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, where ``pieces`` maps each length to its count per sequence."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, classes: int = 256
) -> list[PackingPattern]:
    """Plan how to pack ``histogram[n]`` pieces of each length n >= 1 into sequences of length ``len(histogram) - 1``.

    Lengths are rounded up into ``classes`` equal-width size classes. Every combination of at most ``depth`` classes
    that fills a sequence gets a repeat count by least squares against the histogram. The counts are rounded and filled
    with the available pieces. Remaining pieces are packed greedily by exact length, with no depth limit.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    plan = [_allocate_pattern(remaining, [window])] if remaining[window] else []
    class_width = math.ceil(window / classes)
    capacity = window // class_width
    class_counts = (
        remaining[1 : capacity * class_width + 1]
        .reshape(capacity, class_width)
        .sum(axis=1)
    )
    combinations = list(_integer_partitions(capacity, depth, capacity))
    packing_matrix = np.column_stack(
        [np.bincount(sizes, minlength=capacity + 1)[1:] for sizes in combinations]
    )
    # Weight residuals by length: short leftover pieces are easy to pack afterwards, but long ones are not.
    weights = np.arange(1, capacity + 1) / capacity
    repeat_counts = np.rint(
        non_negative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
    ).astype(np.int64)

    for sizes, repeats in zip(combinations, repeat_counts.tolist()):
        while repeats and (
            lengths := _pick_lengths_by_class(remaining, sizes, class_width)
        ):
            plan.append(_allocate_pattern(remaining, lengths, repeats))
            repeats -= plan[-1].repeats
    while remaining.any():
        plan.append(_allocate_pattern(remaining, _pick_lengths_greedily(remaining)))
    return plan


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimise ``|matrix @ x - target|`` over x >= 0 by Lawson and Hanson's active-set method.

    The solution has no more non-zero entries than the matrix has rows, so rounding it introduces little error.
    """
    support = np.zeros(0, np.int64)
    coeffs = np.zeros(0)
    min_gain = TOLERANCE * np.abs(target).max()
    for _ in range(10 * len(target)):
        gain = (target - matrix[:, support] @ coeffs) @ matrix
        gain[support] = 0
        if gain.max() <= min_gain or len(support) == len(target):
            break
        support = np.append(support, gain.argmax())
        coeffs = np.append(coeffs, 0)
        while ((unconstrained := _least_squares(matrix[:, support], target)) < 0).any():
            # Step towards the unconstrained solution until the first coefficient reaches zero, then drop that column.
            negative = np.flatnonzero(unconstrained < 0)
            steps = coeffs[negative] / (coeffs[negative] - unconstrained[negative])
            coeffs += steps.min() * (unconstrained - coeffs)
            support = np.delete(support, negative[steps.argmin()])
            coeffs = np.delete(coeffs, negative[steps.argmin()])
        coeffs = unconstrained
    return np.bincount(support, coeffs, matrix.shape[1])


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    r_factor = np.linalg.qr(np.column_stack([columns, target]), mode="r")[
        : columns.shape[1]
    ]
    return np.linalg.solve(r_factor[:, :-1], r_factor[:, -1])


def _integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``depth`` non-increasing parts, each at most ``max_part``."""
    if not total:
        yield ()
        return
    for first in range(min(total, max_part), math.ceil(total / depth) - 1, -1):
        for rest in _integer_partitions(total - first, depth - 1, first):
            yield first, *rest


def _pick_lengths_by_class(
    remaining: np.ndarray, sizes: tuple[int, ...], class_width: int
) -> list[int]:
    """Return the longest available length for each size class, or an empty list if any class is exhausted."""
    lengths = []
    for size in sizes:
        class_lengths = range(size * class_width, (size - 1) * class_width, -1)
        lengths.append(
            next(
                (
                    length
                    for length in class_lengths
                    if remaining[length] > lengths.count(length)
                ),
                0,
            )
        )
    return lengths if all(lengths) else []


def _pick_lengths_greedily(remaining: np.ndarray) -> list[int]:
    """Fill one sequence with the longest pieces that fit, preferring pairs that exactly fill the remaining space."""
    remaining, capacity, lengths = remaining.copy(), len(remaining) - 1, []
    while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
        exact_fits = candidates[
            (candidates == capacity)
            | (remaining[capacity - candidates] > (2 * candidates == capacity))
        ]
        lengths.append(
            int(exact_fits[-1] if lengths and len(exact_fits) else candidates[-1])
        )
        remaining[lengths[-1]] -= 1
        capacity -= lengths[-1]
    return lengths


def _allocate_pattern(
    remaining: np.ndarray, lengths: list[int], max_repeats: float = math.inf
) -> PackingPattern:
    """Allocate as many sequences of ``lengths`` as possible, up to ``max_repeats``, updating ``remaining`` in place."""
    pieces = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in pieces.items()),
        )
    )
    for length, count in pieces.items():
        remaining[length] -= count * repeats
    return PackingPattern(pieces, repeats)
