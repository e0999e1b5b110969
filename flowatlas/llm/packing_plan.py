"""Plan which lengths to pack into one sequence, and how often, from a length histogram.

This is histogram packing by non-negative least squares (Krell, Kosec, Perez and Fitzgibbon, 2021). Its cost
depends only on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(histogram: np.ndarray, depth: int) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, with exactly ``histogram[n]`` slots of length ``n``.

    The sequence length is the histogram's last index. Least squares gives the counts of the exact-fit patterns
    of up to ``depth`` lengths. Pieces that remain after rounding those counts are packed greedily.
    """
    size = len(histogram) - 1
    patterns = np.array(
        [
            pattern + (0,) * (depth - len(pattern))
            for pattern in iter_exact_fit_patterns(size, depth, size)
        ]
    )
    # Weight residuals by length to prioritize long pieces, which are hard to place later.
    counts = solve_pattern_counts(
        patterns, histogram, weights=np.arange(size + 1) / size
    )

    plan, remaining = Counter(), histogram.copy()
    for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        _allocate_pattern(
            plan,
            remaining,
            tuple(filter(None, patterns[index].tolist())),
            round(counts[index]),
        )
    while remaining.any():
        _allocate_pattern(
            plan, remaining, _fill_longest_first(remaining, size), remaining.max()
        )
    return +plan


def iter_exact_fit_patterns(
    capacity: int, depth: int, max_length: int
) -> Iterator[Pattern]:
    """Yield all descending tuples of at most ``depth`` lengths, each up to ``max_length``, that sum to ``capacity``."""
    if capacity == 0:
        yield ()
        return
    for first in range(min(capacity, max_length), (capacity - 1) // depth, -1):
        for rest in iter_exact_fit_patterns(capacity - first, depth - 1, first):
            yield first, *rest


def solve_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Find the non-negative pattern counts that minimize the weighted squared error against the histogram.

    Uses the Lawson-Hanson active set method, which selects no more patterns than there are lengths, so the
    rounding error is small. Each row of ``patterns`` holds zero-padded lengths, and ``weights[0]`` must be 0.
    """
    target = weights * histogram
    tolerance = 1e-9 * target.max()
    active, counts = np.empty(0, int), np.empty(0)
    columns = np.empty((0, len(target)))
    gram = np.empty((0, 0))
    for _ in range(10 * len(target)):
        neg_gradient = (weights * (target - counts @ columns))[patterns].sum(axis=1)
        neg_gradient[active] = 0
        best = neg_gradient.argmax()
        if neg_gradient[best] <= tolerance:
            break
        columns = np.vstack(
            [columns, weights * np.bincount(patterns[best], minlength=len(target))]
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = columns @ columns[-1]
        active = np.append(active, best)
        counts = np.append(counts, 0)
        # Step towards the unconstrained optimum, dropping patterns from the active set as their counts reach zero.
        while (optimum := np.linalg.solve(gram, columns @ target)).min(initial=0) < 0:
            infeasible = np.flatnonzero(optimum < 0)
            step_sizes = counts[infeasible] / (counts[infeasible] - optimum[infeasible])
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            counts = (counts + step_sizes.min() * (optimum - counts))[keep_mask]
            active = active[keep_mask]
            columns = columns[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        counts = optimum
    solution = np.zeros(len(patterns))
    solution[active] = counts
    return solution


def _fill_longest_first(remaining: np.ndarray, capacity: int) -> Pattern:
    """Greedily fill one sequence with the longest remaining pieces that fit."""
    pattern = []
    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = min(capacity // length, remaining[length])
        pattern += [length] * count
        capacity -= length * count
    return tuple(pattern)


def _allocate_pattern(
    plan: Counter[Pattern], remaining: np.ndarray, pattern: Pattern, max_count: int
) -> None:
    """Add a pattern to the plan up to ``max_count`` times, as ``remaining`` allows, and deduct the pieces used."""
    lengths, required = np.unique(pattern, return_counts=True)
    count = int(min(max_count, (remaining[lengths] // required).min()))
    remaining[lengths] -= count * required
    plan[pattern] += count
