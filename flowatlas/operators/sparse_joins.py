"""Selective joins that use a Bloom filter to avoid shuffling wide rows that have no match.

A Bloom filter built from the right side's join keys is applied when the left side is scanned. Its size is capped.
More keys only send more false positives to the exact join, so the filter never affects the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, get

# 16 MiB, which rejects 99% of unmatched rows at 8 million keys and still a third of them at 100 million.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4


def build_bloom_filter_condition(
    df: DataFrame, join_keys: Sequence[str], max_words: int = MAX_FILTER_WORDS
) -> Column:
    """Build a predicate that matches every row whose ``join_keys`` values occur in ``df``, with few false positives.

    The predicate is never null. The key columns must have the same types on both sides. ``df`` is scanned twice.
    """
    num_words = min(df.count() // _KEYS_PER_WORD + 1, max_words)
    hash_sql = f"xxhash64({', '.join(join_keys)})"
    word_index = expr(f"int(shiftrightunsigned({hash_sql}, 18) % {num_words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )

    nonzero_words = (
        df.groupBy(word_index.alias("word"))
        .agg(bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # A scalar subquery sends the filter to each executor once and keeps it out of the query plan text.
    bitmap = df.sparkSession.createDataFrame(
        pa.table({"words": pa.ListArray.from_arrays([0, num_words], words)})
    )
    return get(bitmap.scalar(), word_index).bitwiseAND(bitmask) == bitmask


def bloom_filter_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner``, ``left_semi``, ``left`` or ``left_anti`` join, prefiltering the left side with a Bloom filter.

    The last two join types scan the left side twice, which is cheaper than shuffling it.
    """
    might_match = build_bloom_filter_condition(right, join_keys)
    joined = left.filter(might_match).join(right, list(join_keys), how)
    if how in ("inner", "left_semi"):
        return joined
    if how in ("left", "left_anti"):
        return joined.unionByName(left.filter(~might_match), allowMissingColumns=True)
    raise ValueError(f"A {how} join needs every row of both sides.")
