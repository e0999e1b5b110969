"""SimHash fingerprints (Charikar, 2002) of sliding windows, and an index for Hamming radius search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from flowatlas.llm.batches import RaggedArray, concat_ranges, chunk_by_weight

# Each per-bit count must fit in one byte.
MAX_WINDOW_SIZE = 255

_BLOCKS = 4
# Bit counts are summed in slices that fit the CPU cache, and yielded in chunks that amortize loading an index.
_WINDOWS_PER_SUM = 1 << 12
_WINDOWS_PER_CHUNK = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 20


def window_fingerprints(
    features: np.ndarray, window_sizes: Sequence[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(window size, start offset, fingerprints)`` for each chunk and each of ``window_sizes``.

    A fingerprint bit is set if it is set in the majority of the window's 64-bit ``features``.
    """
    for start in range(0, len(features), _WINDOWS_PER_CHUNK):
        parts = {size: [] for size in window_sizes}
        for offset in range(
            start, min(start + _WINDOWS_PER_CHUNK, len(features)), _WINDOWS_PER_SUM
        ):
            bit_counts = _cumulative_bit_counts(
                features[offset : offset + _WINDOWS_PER_SUM + max(window_sizes) - 1]
            )
            for size in window_sizes:
                end_counts = bit_counts[size : size + _WINDOWS_PER_SUM]
                parts[size].append(
                    np.packbits(
                        (end_counts - bit_counts[: len(end_counts)]).view(np.uint8)
                        > size // 2
                    )
                )
        yield from (
            (size, start, np.concatenate(parts[size]).view(np.uint64))
            for size in window_sizes
        )


def _cumulative_bit_counts(features: np.ndarray) -> np.ndarray:
    """Return per-bit prefix sums, packed as eight one-byte counters per uint64. Carries cancel out on subtraction."""
    bit_counts = np.zeros((len(features) + 1, 8), np.uint64)
    np.cumsum(
        np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8),
        axis=0,
        out=bit_counts[1:],
    )
    return bit_counts


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) on four 16-bit blocks.

    Each block has its own radius, chosen so that a fingerprint that exceeds it in all four blocks is outside
    the overall radius. Every variant within a block's radius is indexed, so a search takes one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(1 << 16, dtype=np.uint16)
        for block_index, block in enumerate(_blocks(fingerprints)):
            flip_masks = values[
                np.bitwise_count(values) < (radius + _BLOCKS - block_index) // _BLOCKS
            ]
            variants = (block[:, None] ^ flip_masks).ravel()
            entries = np.arange(len(block), dtype=np.int32).repeat(len(flip_masks))[
                variants.argsort(kind="stable")
            ]
            counts = np.bincount(variants, minlength=len(values))
            self._tables.append(
                (
                    counts > 0,
                    RaggedArray(
                        entries, np.append(0, counts.cumsum()).astype(np.int32)
                    ),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(query index, fingerprint index)`` for each match within the radius. Pairs may be duplicated."""
        for block, (is_indexed, table) in zip(
            _blocks(queries).astype(np.intp, order="C"), self._tables, strict=True
        ):
            hit_ids = np.flatnonzero(is_indexed.take(block))
            keys = block.take(hit_ids)
            starts = table.offsets.take(keys)
            counts = table.offsets.take(keys + 1) - starts
            for batch in chunk_by_weight(counts, _CANDIDATES_PER_BATCH):
                query_ids = hit_ids[batch].repeat(counts[batch])
                entry_ids = table.values.take(
                    concat_ranges(starts[batch], counts[batch])
                )
                is_match = (
                    np.bitwise_count(
                        queries.take(query_ids) ^ self._fingerprints.take(entry_ids)
                    )
                    <= self._radius
                )
                yield from zip(
                    query_ids[is_match].tolist(),
                    entry_ids[is_match].tolist(),
                    strict=True,
                )


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
