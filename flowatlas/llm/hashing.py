"""Vectorized 64-bit hashing of the words and shingles in a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowatlas.llm.batches import (
    CHUNK_BYTES,
    RaggedArray,
    concat_ranges,
    chunk_by_weight,
)

# SplitMix64 constants.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IN_PLAIN_WORD = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_WIDE_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_SCRIPT_WITHOUT_SPACES = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers, in place."""
    values ^= values >> 30
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_whitespace_words(texts: pa.Array) -> RaggedArray:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return _hash_words(pc.ascii_lower(texts), _NOT_SPACE)[0]


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash each lowercased alphanumeric word. Each Chinese or Japanese character counts as one word."""
    return hash_words_and_stems(texts, ())[0]


def hash_words_and_stems(
    texts: pa.Array, stem_bytes: Sequence[int]
) -> list[RaggedArray]:
    """Hash words as in :func:`hash_normalized_words`: first whole, then truncated to each length in ``stem_bytes``."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    normalized = pc.replace_substring_regex(normalized, _SCRIPT_WITHOUT_SPACES, r" \0 ")
    return _hash_words(normalized, _IN_PLAIN_WORD, stem_bytes)


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive word hashes."""
    n_shingles = max(len(words) - size + 1, 0)
    hashes = np.full(n_shingles, size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO
        hashes += words[offset : offset + n_shingles]
    return mix64(hashes)


def build_shingle_sets(words: RaggedArray, size: int) -> RaggedArray:
    """Return the sorted, distinct ``size``-word shingles of each text.

    A text with fewer than ``size`` words yields one shingle, or none if it has no words.
    """
    shingles = hash_shingles(words.values, size)
    sets = []
    for i, (start, n_words) in enumerate(
        zip(words.offsets.tolist(), words.lengths.tolist(), strict=False)
    ):
        text_shingles = (
            shingles[start : start + n_words - size + 1]
            if n_words >= size
            else hash_shingles(words[i], n_words or 1)
        )
        sets.append(sorted_distinct(text_shingles))
    return RaggedArray.of_lengths(
        np.concatenate(sets), [len(text_shingles) for text_shingles in sets]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Avoids ``np.unique``, whose hash table is several times slower than sorting."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _hash_words(
    texts: pa.Array, is_word_byte: np.ndarray, stem_bytes: Sequence[int] = ()
) -> list[RaggedArray]:
    """Hash each word as the sum of its (position, byte) hashes, so one prefix sum yields all word and stem hashes."""
    text_bytes = RaggedArray.of_bytes(texts)
    padded = np.insert(text_bytes.values, text_bytes.offsets, ord(" "))
    word_mask = is_word_byte.take(padded)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    hashes = np.empty((1 + len(stem_bytes), len(starts)), np.uint64)
    for chunk in chunk_by_weight(lengths, CHUNK_BYTES):
        word_lengths = lengths[chunk]
        span = slice(starts[chunk.start], starts[chunk.stop - 1] + word_lengths[-1])
        word_offsets = np.cumsum(word_lengths) - word_lengths
        byte_keys = (
            concat_ranges(np.ones_like(word_lengths), word_lengths).view(np.uint64) << 8
        )
        byte_keys |= padded[span][word_mask[span]]
        prefix_sums = np.zeros(len(byte_keys) + 1, np.uint64)
        np.cumsum(mix64(byte_keys), out=prefix_sums[1:])
        for row, stem_lengths in enumerate(
            [word_lengths, *(np.minimum(word_lengths, size) for size in stem_bytes)]
        ):
            hashes[row, chunk] = (
                prefix_sums[word_offsets + stem_lengths] - prefix_sums[word_offsets]
            )
    offsets = np.searchsorted(
        starts, text_bytes.offsets + np.arange(len(text_bytes.offsets))
    )
    return [RaggedArray(row, offsets) for row in hashes]
