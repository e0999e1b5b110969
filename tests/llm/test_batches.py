import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowatlas.llm.batches import chunk_by_weight, rebatch_by_group
from flowatlas.llm.hashing import hash_normalized_words, hash_whitespace_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 30), max_size=8))
def test_rebatch_never_splits_groups_across_batches(keys, split_points):
    input_batch = pa.record_batch({"key": pa.array(sorted(keys), "int64")})
    boundaries = [
        0,
        *sorted(min(point, len(input_batch)) for point in split_points),
        len(input_batch),
    ]
    rebatched = rebatch_by_group(
        (input_batch[start:end] for start, end in zip(boundaries, boundaries[1:])),
        "key",
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatched
        for start, end in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_chunk_by_weight_isolates_oversized_item():
    assert list(chunk_by_weight(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@hypothesis_settings
@given(
    st.lists(
        st.text("abABéÉ \t\n\x0b\x1c\u00a0\x00", max_size=12), min_size=1, max_size=8
    )
)
def test_word_hashes_match_iff_words_match(texts):
    hashes = hash_whitespace_words(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_normalized_word_hashes_ignore_unicode_case_and_punctuation():
    hashes = hash_normalized_words(pa.array(["«Éa», b—C. 日本", "éa b c 日 本"]))
    assert len(hashes[0]) == 5 and hashes[0].tolist() == hashes[1].tolist()
