"""Group equal fixed-length windows of a byte array by expanding intervals of its Burrows-Wheeler transform (BWT).

Uses the longest common prefix (LCP) algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). It computes LCP
values in increasing order, so it can stop at the window length: any entry still unset marks a duplicate window.
"""

from __future__ import annotations

import numpy as np

from flowatlas.llm.batches import concat_ranges


def group_equal_windows(
    data: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions 0 to ``len(data)``, ordered so equal windows are adjacent, and each group's start index.

    A position with fewer than ``window_length`` bytes remaining forms its own group.
    """
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffixes = build_suffix_array(symbols, window_length)
    lcp = build_bounded_lcp_array(symbols.take(suffixes - 1), window_length)
    return suffixes, np.flatnonzero(lcp < window_length)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols. The last symbol must be the only 0.

    This ordering is enough for backward extension of strings up to that length. Each pass packs as many ranks
    from the previous pass as fit into one integer sort key.
    """
    size = len(symbols)
    ranks = symbols.astype(np.int64)
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        keys = ranks.copy()
        for part in range(1, 63 // rank_bits):
            keys <<= rank_bits
            next_ranks = ranks[part * sorted_depth :]
            keys[: len(next_ranks)] |= next_ranks
        sorted_depth *= 63 // rank_bits
        suffixes = keys.argsort()
        if sorted_depth >= depth:
            return suffixes
        keys = keys.take(suffixes)
        ranks[suffixes[1:]] = np.cumsum(keys[1:] != keys[:-1])
        if ranks[suffixes[-1]] == size - 1:
            return suffixes


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Rows that share a prefix form an interval. Step ``n`` extends all pending intervals, whose prefixes have
    length ``n``, by every symbol that precedes them. If a new interval ends at a boundary whose LCP is still
    unset, the rows on either side share exactly ``n`` symbols; only those intervals remain pending.
    """
    size = len(bwt)
    rows_by_symbol = bwt.argsort(kind="stable").astype(np.int32)
    is_same_symbol = np.diff(bwt.take(rows_by_symbol)) == 0
    # For each row: its last-to-first (LF) mapping, and the previous and next rows with the same BWT symbol.
    lf_mapping = np.empty(size, np.int32)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    lf_mapping[rows_by_symbol] = np.arange(size, dtype=np.int32)
    prev_occurrence[rows_by_symbol[1:]] = np.where(
        is_same_symbol, rows_by_symbol[:-1], -1
    )
    next_occurrence[rows_by_symbol[:-1]] = np.where(
        is_same_symbol, rows_by_symbol[1:], size
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The first and last occurrences of each symbol in an interval map to the bounds of the extended interval.
        first_rows = lf_mapping.take(
            rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        )
        last_rows = lf_mapping.take(
            rows.compress(next_occurrence.take(rows) >= ends.repeat(widths))
        )
        starts = np.sort(first_rows)
        ends = np.sort(last_rows) + 1
        is_new = lcp.take(ends) == max_lcp
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]
