"""Find documents that contain an exact or near-exact copy of a benchmark item.

Every document window with the length of a benchmark item gets a SimHash of its word bigrams. A Hamming index
returns all candidate items within a radius, which are then verified exactly with weighted shingles. A verbatim
copy has distance 0 and is always found; an edited one is found if any window over it stays within the radius.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from flowatlas.llm.batches import (
    Batches,
    RaggedArray,
    broadcast,
    map_batches,
    chunk_by_bytes,
)
from flowatlas.llm.documents import (
    DOCUMENT_KEY,
    apply_filter_decisions,
    select_with_keys,
    valid_utf8_text,
)
from flowatlas.llm.hashing import (
    hash_shingles,
    hash_normalized_words,
    build_shingle_sets,
)
from flowatlas.llm.simhash import MAX_WINDOW_SIZE, HammingIndex, window_fingerprints
from flowatlas.storage import Workspace, create_empty_df, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
HAMMING_RADIUS = 11
# The benchmark is broadcast in blocks of about this many words, and the corpus is scanned once per block.
BLOCK_WORDS = 200_000

# The window size is the item length rounded down to this many significant bits, so that items can share windows.
_SIZE_DIGITS = 4
_FEATURE_WORDS = 2
_CHUNK_BYTES = 1 << 21

_MATCH_SCHEMA = """doc_id long, doc_key long, text_key long,
    item_id long, similarity double, first_word long, n_words long"""


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    radius: int = HAMMING_RADIUS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the best window (``first_word``, ``n_words``, ``similarity``) per input row and matched ``item_id``.

    Case and punctuation are ignored. Similarity is the fraction of the item's shingles found in the window, each
    weighted by ``1 / sqrt(items containing it)`` to downweight preambles shared by many items. It must reach
    ``threshold``; ties go to the first window. Null items, items shorter than a shingle, and null or empty
    texts never match. Duplicate rows and rows with null ids are searched like any other.
    """
    spark = documents.sparkSession
    texts = select_with_keys(documents).select(
        col("doc_id").cast("long").alias("doc_id"),
        *DOCUMENT_KEY,
        valid_utf8_text().alias("text"),
    )
    match_dfs = [create_empty_df(spark, _MATCH_SCHEMA)]
    with Workspace(spark) as workspace:
        items = _build_weighted_items(workspace, benchmark, shingle_words)
        num_blocks = -(
            -(items.agg(F.sum(F.size("words"))).first()[0] or 0) // block_words
        )
        for block in range(num_blocks):
            block_items = items.filter(
                pmod("number", lit(num_blocks)) == block
            ).toArrow()
            item_arrays = (
                RaggedArray.of_lists(block_items[name].combine_chunks())
                for name in ("words", "shingles", "weights")
            )
            matcher = _Matcher(
                block_items["item_id"].to_pylist(),
                *item_arrays,
                shingle_words,
                threshold,
                radius,
            )
            match_dfs.append(_find_matches(texts, matcher))
    return reduce(DataFrame.union, match_dfs)


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and highest ``similarity`` (0 if none)."""
    matches_by_document = find_benchmark_matches(
        documents, benchmark, **match_options
    ).groupBy(*DOCUMENT_KEY)
    matches_by_document = matches_by_document.agg(
        expr("count(DISTINCT struct(item_id)) AS n_items"),
        expr("max(similarity) AS similarity"),
    )
    # Materialize the aggregate so adaptive query execution can split join partitions skewed by duplicate rows.
    scored = (
        select_with_keys(documents)
        .drop("text")
        .join(materialize(matches_by_document), DOCUMENT_KEY, "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return scored.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "similarity"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Return the rows of ``documents`` for which :func:`find_benchmark_matches` finds no match."""
    decisions = find_benchmark_matches(documents, benchmark, **match_options).select(
        *DOCUMENT_KEY, lit(False).alias("stays")
    )
    return apply_filter_decisions(documents, materialize(decisions.distinct()))


def _build_weighted_items(
    workspace: Workspace, benchmark: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each distinct benchmark item with its hashed ``words``, hashed ``shingles`` and shingle ``weights``."""

    def hash_items(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            words = hash_normalized_words(batch["text"])
            hashed = batch.drop_columns("text").append_column("words", words.to_arrow())
            yield hashed.append_column(
                "shingles", build_shingle_sets(words, shingle_words).to_arrow()
            )

    texts = benchmark.select(
        col("item_id").cast("long").alias("item_id"), valid_utf8_text().alias("text")
    ).distinct()
    items = texts.withColumn("number", xxhash64("item_id", "text"))
    items = map_batches(
        items,
        hash_items,
        "item_id long, number long, words array<long>, shingles array<long>",
    )
    items = workspace.store(
        items.filter(F.size("words") >= max(shingle_words, _FEATURE_WORDS))
    )
    item_shingles = items.select("number", explode("shingles").alias("shingle"))
    weights = workspace.store(
        item_shingles.groupBy("shingle").agg(expr("1 / sqrt(count(*)) AS weight"))
    )
    pairs = sort_array(collect_list(struct("shingle", "weight")))
    weighted = item_shingles.join(weights, "shingle").groupBy("number")
    weighted = weighted.agg(
        pairs["shingle"].alias("shingles"), pairs["weight"].alias("weights")
    )
    return workspace.store(items.drop("shingles").join(weighted, "number"))


def _find_matches(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    broadcast_matcher = broadcast(texts.sparkSession, matcher)

    def search(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                yield broadcast_matcher.value.search(batch[chunk])

    try:
        return materialize(map_batches(texts, search, _MATCH_SCHEMA))
    finally:
        broadcast_matcher.unpersist()


@dataclass(frozen=True)
class _Matcher:
    """Matches documents against one block of benchmark items."""

    item_ids: list[int | None]
    words: RaggedArray
    shingles: RaggedArray
    weights: RaggedArray
    shingle_words: int
    threshold: float
    radius: int

    def search(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        words = hash_normalized_words(documents["text"])
        best_matches = {}
        for row, item, start in sorted(self._candidates(words)):
            window = words[row][max(start, 0) : start + len(self.words[item])]
            similarity = self._similarity(item, window)
            if (
                similarity >= self.threshold
                and similarity > best_matches.get((row, item), [-1])[0]
            ):
                best_matches[row, item] = similarity, max(start, 0), len(window)

        matches = documents.drop_columns("text").take(
            pa.array([row for row, _ in best_matches], pa.int64())
        )
        matches = matches.append_column(
            "item_id",
            pa.array([self.item_ids[item] for _, item in best_matches], pa.int64()),
        )
        field_types = {
            "similarity": "double",
            "first_word": "int64",
            "n_words": "int64",
        }
        for field_index, (name, dtype) in enumerate(field_types.items()):
            matches = matches.append_column(
                name,
                pa.array(
                    [match[field_index] for match in best_matches.values()], dtype
                ),
            )
        return matches

    def _candidates(self, words: RaggedArray) -> set[tuple[int, int, int]]:
        """Return ``(row, item, start)`` for all windows within the Hamming radius.

        ``start`` is the word offset in the document at which the item would begin.
        """
        candidates = set()
        if not self._indexes:
            return candidates
        features = hash_shingles(words.values, _FEATURE_WORDS)
        for size, chunk_start, fingerprints in window_fingerprints(
            features, list(self._indexes)
        ):
            index, item_offsets = self._indexes[size]
            for query, entry in index.search(fingerprints):
                position, (item, offset) = chunk_start + query, item_offsets[entry]
                row = int(words.owner_at(position))
                if position + size + _FEATURE_WORDS - 1 <= words.offsets[row + 1]:
                    candidates.add(
                        (row, item, position - offset - int(words.offsets[row]))
                    )
        return candidates

    def _similarity(self, item: int, window: np.ndarray) -> float:
        in_window = np.isin(
            self.shingles[item],
            hash_shingles(window, self.shingle_words).view(np.int64),
        )
        return round(self.weights[item][in_window].sum() / self.weights[item].sum(), 12)

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Map each window size to a Hamming index of the windows covering its items, and their ``(item, offset)`` pairs."""
        fingerprints = defaultdict(list)
        item_offsets = defaultdict(list)
        for item in range(len(self.words)):
            features = hash_shingles(self.words[item].view(np.uint64), _FEATURE_WORDS)
            size = min(len(features), MAX_WINDOW_SIZE)
            size -= size % (1 << max(size.bit_length() - _SIZE_DIGITS, 0))
            item_fingerprints = np.concatenate(
                [chunk for _, _, chunk in window_fingerprints(features, [size])]
            )
            for offset in [
                *range(0, len(item_fingerprints) - 1, size),
                len(item_fingerprints) - 1,
            ]:
                fingerprints[size].append(item_fingerprints[offset])
                item_offsets[size].append((item, offset))
        return {
            size: (
                HammingIndex(np.array(fingerprints[size]), self.radius),
                item_offsets[size],
            )
            for size in item_offsets
        }
