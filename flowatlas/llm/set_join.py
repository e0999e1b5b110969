"""Exact Jaccard similarity self-join on a bounded group of sets, with both skipping methods of Wang et al. (2017).

*Index-level skipping.* Each token's posting list is split into blocks by set size and sorted by token position.
The position filter accepts a prefix of each block, and the remaining entries are never read.

*Answer-level skipping.* A set that is similar to an earlier one reuses that set's overlap counts and adjusts
them for the few added or removed tokens, instead of verifying each candidate from scratch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from flowatlas.llm.batches import RaggedArray, concat_ranges, find_run_starts

# Number of recent sets whose overlap counts are cached for reuse by later sets.
_RESULT_CACHE_SIZE = 256


class SetJoin:
    """Similarity join over sets sorted by ascending ``sizes``.

    ``tokens`` holds the suffix of each set under a global token order. The preceding tokens are unique to
    their set, so only their count matters.
    """

    def __init__(self, tokens: RaggedArray, sizes: np.ndarray, threshold: Fraction):
        vocabulary, token_ids = np.unique(tokens.values, return_inverse=True)
        self._sets = RaggedArray(token_ids, tokens.offsets)
        self._sizes = sizes.astype(np.int64)
        self._above, self._below = threshold.as_integer_ratio()
        set_ids = self._sets.owners()
        self._holders = RaggedArray.of_lengths(
            set_ids[np.argsort(token_ids)], np.bincount(token_ids)
        )
        self._marks = np.zeros(len(vocabulary), bool)
        self._answers: dict[int, np.ndarray] = {}
        self._is_remembered = np.zeros(len(sizes), bool)
        self.derived_overlaps = 0

        # A set is only probed by sets at least as large, so indexing a short prefix is enough.
        size = self._sizes[set_ids]
        position = concat_ranges(self._sizes - tokens.lengths, tokens.lengths)
        indexed = np.flatnonzero(position <= size - self._needed(size, size))
        entries = indexed[
            np.lexsort((position[indexed], size[indexed], token_ids[indexed]))
        ]
        self._stride = int(self._sizes[-1]) + 1
        self._block_starts = find_run_starts(token_ids[entries], size[entries])
        self._block_keys = (token_ids[entries] * self._stride + size[entries])[
            self._block_starts
        ]
        blocks = RaggedArray(
            entries, np.append(self._block_starts, len(entries))
        ).owners()
        self._entry_keys = blocks * self._stride + position[entries]
        self._entry_sets = set_ids[entries]

    def links(
        self, candidate_filter: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's id with the ids of the earlier sets that meet the similarity threshold.

        ``candidate_filter(set_id, candidates, positions)`` selects the candidates to verify. ``positions`` are
        indices into the flattened ``tokens``, locating this set's first shared token with each candidate.
        """
        for set_id in range(1, len(self._sizes)):
            hit_ids, positions = self._probe(set_id)
            hit_counts = np.bincount(hit_ids)[:set_id]
            first_positions = np.full(len(self._sizes), len(self._sets.values))
            np.minimum.at(first_positions, hit_ids, positions)
            candidates = np.flatnonzero(hit_counts)
            selected = candidates[
                candidate_filter(set_id, candidates, first_positions[candidates])
            ]
            if not len(selected):
                continue
            reference_id = candidates[
                np.argmax(hit_counts[candidates] * self._is_remembered[candidates])
            ]
            overlaps = self._overlaps(set_id, selected, reference_id)
            yield set_id, selected[
                overlaps >= self._needed(self._sizes[set_id], self._sizes[selected])
            ]

    def _needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of these sizes to meet the threshold."""
        return -(-self._above * (size + other_size) // (self._above + self._below))

    def _probe(self, set_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the set id and probe token position of each index hit that passes the length and position filters."""
        size = self._sizes[set_id]
        tokens = self._sets[set_id]
        min_size = -(-self._above * size // self._below)
        remaining = np.arange(len(tokens), min_size - 1, -1)
        max_sizes = np.minimum(
            remaining * (self._above + self._below) // self._above - size, size
        )

        keys = tokens[: len(remaining)] * self._stride
        first_blocks = np.searchsorted(self._block_keys, keys + min_size)
        counts = np.maximum(
            np.searchsorted(self._block_keys, keys + max_sizes, side="right")
            - first_blocks,
            0,
        )
        blocks = concat_ranges(first_blocks, counts)
        sizes = self._block_keys[blocks] % self._stride
        starts = self._block_starts[blocks]
        last_positions = sizes - self._needed(size, sizes)
        lengths = (
            np.searchsorted(
                self._entry_keys, blocks * self._stride + last_positions, side="right"
            )
            - starts
        )

        positions = (
            (self._sets.offsets[set_id] + np.arange(len(remaining)))
            .repeat(counts)
            .repeat(lengths)
        )
        return self._entry_sets.take(concat_ranges(starts, lengths)), positions

    def _overlaps(
        self, set_id: int, candidates: np.ndarray, reference_id: int
    ) -> np.ndarray:
        """Compute overlaps incrementally from those of ``reference_id`` or directly, whichever reads fewer tokens."""
        direct_cost = _lengths(self._sets, candidates).sum()
        if reference_id in self._answers:
            added = self._difference(set_id, reference_id)
            removed = self._difference(reference_id, set_id)
            if (
                _lengths(self._holders, np.concatenate([added, removed])).sum()
                < direct_cost
            ):
                self.derived_overlaps += len(candidates)
                delta = self._count_holders(added) - self._count_holders(removed)
                return self._remember(set_id, self._answers[reference_id] + delta)[
                    candidates
                ]
        # Computing overlaps with all sets is worth several times the cost, since later sets can reuse them.
        if _lengths(self._holders, self._sets[set_id]).sum() < 8 * direct_cost:
            return self._remember(set_id, self._count_holders(self._sets[set_id]))[
                candidates
            ]
        candidate_sets = _gather(self._sets, candidates)
        return np.add.reduceat(
            self._contains(set_id, candidate_sets.values),
            candidate_sets.offsets[:-1],
            dtype=np.int32,
        )

    def _contains(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._sets[set_id]] = True
        is_member = self._marks.take(tokens)
        self._marks[self._sets[set_id]] = False
        return is_member

    def _difference(self, set_id: int, other_id: int) -> np.ndarray:
        return self._sets[set_id][~self._contains(other_id, self._sets[set_id])]

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each set contains."""
        return np.bincount(
            _gather(self._holders, tokens).values, minlength=len(self._sizes)
        )

    def _remember(self, set_id: int, overlaps: np.ndarray) -> np.ndarray:
        self._answers[set_id], self._is_remembered[set_id] = overlaps, True
        if len(self._answers) > _RESULT_CACHE_SIZE:
            oldest_id = next(iter(self._answers))
            del self._answers[oldest_id]
            self._is_remembered[oldest_id] = False
        return overlaps


def _lengths(lists: RaggedArray, indices: np.ndarray) -> np.ndarray:
    return lists.offsets[indices + 1] - lists.offsets[indices]


def _gather(lists: RaggedArray, indices: np.ndarray) -> RaggedArray:
    lengths = _lengths(lists, indices)
    return RaggedArray.of_lengths(
        lists.values.take(concat_ranges(lists.offsets[indices], lengths)), lengths
    )
