import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from flowatlas.llm import burrows_wheeler, queries, substring_dedup
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    apply_random_edits,
    generate_text,
    create_documents_df,
)


def deduplicate_brute_force(rows, min_length=100):
    """Return a Counter of (ID, byte length, removed spans, remaining bytes) tuples, one per input row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            removed_spans,
            bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
        )
    return Counter(results[row] for row in rows)


def run_substring_dedup(spark, rows, **options):
    result = substring_dedup.remove_duplicate_substrings(
        create_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.binary(max_size=300).map(
        lambda data: bytes(byte % 3 * 127 for byte in data) * 2
    ),
    st.integers(1, 120),
)
def test_bounded_lcp_array_matches_common_prefixes_of_adjacent_suffixes(data, limit):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    suffix_array = burrows_wheeler.build_suffix_array(symbols, limit)
    prefixes = [data[offset : offset + limit] for offset in suffix_array]
    assert prefixes == sorted(prefixes)
    lcp_array = burrows_wheeler.build_bounded_lcp_array(
        symbols[suffix_array - 1], limit
    )
    assert lcp_array.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def test_edge_case_rows_match_brute_force(spark):
    min_length_text = "".join(random.Random(0).choices("abcdefgh", k=100))
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = EDGE_CASE_ROWS + [
        (10, min_length_text),
        (11, f"<{min_length_text}>"),
        (12, f"[{min_length_text[:99]}]"),
        (13, min_length_text[:50]),
        (14, min_length_text[50:]),
        (15, min_length_text + min_length_text),
        (16, "z" * 101),
        (17, "ab" * 400),
        (18, "y" * 300_000),
        (19, long_text[120_000:140_000] + " é " + long_text[-150:]),
    ]
    assert run_substring_dedup(spark, rows) == deduplicate_brute_force(rows)


def test_handles_empty_input(spark):
    assert not run_substring_dedup(spark, [])


def test_skewed_shards_requiring_extra_rounds_match_brute_force(spark):
    passage = generate_text(40, "passage")
    page = generate_text(200, "page")
    rows = [
        (i, f"{generate_text(i % 9, i)} {passage} {generate_text(5, -i)}")
        for i in range(900)
    ]
    rows += [(1000 + i, apply_random_edits(page, i % 5, i)) for i in range(300)]
    assert run_substring_dedup(
        spark, rows, shard_bytes=8000
    ) == deduplicate_brute_force(rows)


def test_short_windows_over_small_alphabet_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randint(0, 90))))
        for doc_id in range(150)
    ]
    assert run_substring_dedup(
        spark, rows, min_length=11, shard_bytes=3000
    ) == deduplicate_brute_force(rows, 11)


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    result_df = queries.repeated_substrings(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert collect_row_counts(result_df) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(removed_spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, remaining_bytes in deduplicate_brute_force(
            corpus
        )
    )
