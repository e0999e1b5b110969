"""Deduplicate long byte substrings across a corpus, keeping only the first occurrence of each.

The corpus's suffix array is too large for one task, so it is built in shards of potentially duplicate text:

1. Each window of ``min_length`` bytes has an *anchor* (minimizer): the minimum hash of its shorter substrings.
   Equal windows have equal anchors, and adjacent windows usually share one, so few rows describe all windows.
2. Windows whose anchor occurs once are unique. The others are routed to the anchor's *owner*, the first text
   block that contains it. Adjacent windows usually share an owner too, so they are shuffled as whole passages.
3. The Burrows-Wheeler transform of an owner's passages identifies exactly which windows are duplicates.

A skewed owner, whose passages exceed one shard, is split across several. The first occurrences from those shards
are reprocessed, anchored on the full window, until equal windows are co-located. Hashes are only used for sharding.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from flowatlas.functions.arrays import let
from flowatlas.llm.batches import (
    CHUNK_BYTES,
    Batches,
    RaggedArray,
    map_batches,
    chunk_by_bytes,
    concat_ranges,
    find_run_starts,
    chunk_by_weight,
    rebatch_by_group,
)
from flowatlas.llm.burrows_wheeler import group_equal_windows
from flowatlas.llm.documents import DOCUMENT_KEY, select_with_keys
from flowatlas.llm.hashing import GOLDEN_RATIO, mix64, sorted_distinct
from flowatlas.nested import with_columns_once
from flowatlas.operators.sparse_joins import (
    build_bloom_filter_condition,
    bloom_filter_join,
)
from flowatlas.storage import Workspace, materialize

MIN_LENGTH = 100
SHARD_BYTES = 1 << 20

# Long texts are split into overlapping spans of this many windows.
SPAN_WINDOWS = 1 << 17

_SETTLED, _REPEAT, _OPEN = range(3)


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, maximal ``removed`` ranges and remaining ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_length`` bytes that also occurs earlier in the input: in a
    document with a smaller id, or in the same document, where the two may overlap. Ranges have a ``start`` and
    an exclusive ``end``, which may split a multi-byte character, so ``kept`` is binary.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and get the same
    result. Null ids sort last, and different texts with the same id are ordered by their hash.
    """
    texts = select_with_keys(documents).selectExpr(
        "doc_id", *DOCUMENT_KEY, "binary(text) AS data"
    )
    with Workspace(documents.sparkSession) as workspace:
        duplicate_ranges = _find_duplicate_ranges(
            workspace, _deduplicate_rows(workspace, texts), min_length, shard_bytes
        )
        removed_ranges = materialize(
            duplicate_ranges.groupBy(*DOCUMENT_KEY).agg(
                expr(_merge_ranges(overlap=0)).alias("removed")
            )
        )

    joined = bloom_filter_join(texts, removed_ranges, DOCUMENT_KEY, "left").withColumn(
        "removed", expr("coalesce(removed, array())")
    )
    segments_sql = """zip_with(array_prepend(removed.end, 0), array_append(removed.start, length(data)),
        (start, end) -> string(substring(whole, start + 1, end - start)))"""
    kept_sql = f"binary(array_join({let('whole', 'data', segments_sql)}, ''))"
    return with_columns_once(joined, kept=kept_sql).selectExpr(
        "doc_id", "bigint(length(data)) AS n_bytes", "removed", "kept"
    )


def _deduplicate_rows(workspace: Workspace, texts: DataFrame) -> DataFrame:
    """Drop duplicate rows, which would otherwise skew one task. Only rows whose id may be duplicated are shuffled."""
    duplicate_keys = workspace.store(
        texts.groupBy("doc_key").count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return texts
    may_be_duplicate = build_bloom_filter_condition(duplicate_keys, ["doc_key"])
    return texts.filter(~may_be_duplicate).union(
        texts.filter(may_be_duplicate).distinct()
    )


def _find_duplicate_ranges(
    workspace: Workspace, texts: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return per-document byte ranges, from ``start`` to ``end``, that together cover all duplicate windows."""
    # A shard forwards at most one window per position in its owner block, so it shrinks to a quarter or less.
    block_size = shard_bytes // (4 * min_length)
    if block_size < 1:
        raise ValueError("shard_bytes must be at least four times min_length.")
    offsets_sql = (
        f"explode(sequence(0, length(data) - {min_length}, {SPAN_WINDOWS})) AS start"
    )
    spans = texts.filter(f"length(data) >= {min_length}").selectExpr(
        *DOCUMENT_KEY, "data", offsets_sql
    )
    spans = spans.withColumn(
        "data", expr(f"substring(data, start + 1, {SPAN_WINDOWS + min_length - 1})")
    )

    duplicate_ranges = []
    anchor_length = -(-min_length // 3)
    while not (duplicate_ranges and spans.isEmpty()):
        spans = spans.select(
            *DOCUMENT_KEY,
            "start",
            "data",
            xxhash64(*DOCUMENT_KEY, "start").alias("span"),
        )
        assignments = _shard_passages(
            workspace, spans, min_length, anchor_length, block_size, shard_bytes
        )
        assigned_spans = spans.join(assignments.hint("merge"), "span").dropDuplicates(
            ["span", *DOCUMENT_KEY, "start"]
        )
        passages = assigned_spans.selectExpr(
            *DOCUMENT_KEY, "start", "data", "explode(passages) AS p"
        ).selectExpr(
            "p.shard",
            *DOCUMENT_KEY,
            "start + p.start AS start",
            "substring(data, p.start + 1, p.end - p.start) AS data",
        )
        shards = passages.repartition("shard").sortWithinPartitions("shard")
        schema = "doc_key long, text_key long, start int, end int, data binary"
        shard_results = workspace.store(
            map_batches(
                shards,
                partial(_find_duplicates_in_shards, min_length=min_length),
                schema,
            )
        )
        workspace.free(assignments)
        duplicate_ranges.append(shard_results.filter("data IS NULL").drop("data"))
        spans = shard_results.filter("data IS NOT NULL")
        anchor_length = min_length
    return reduce(DataFrame.union, duplicate_ranges)


def _shard_passages(
    workspace: Workspace,
    spans: DataFrame,
    min_length: int,
    anchor_length: int,
    block_size: int,
    shard_bytes: int,
) -> DataFrame:
    """Assign a ``shard`` to the candidate ``passages`` of each ``span``. Owners split across shards get odd shard ids."""
    find_anchors = partial(
        _find_anchor_runs, min_length=min_length, anchor_length=anchor_length
    )
    schema = "anchor long, places int, span long, start int, end int"
    runs = workspace.store(
        map_batches(spans.select("span", "data"), find_anchors, schema)
    )
    owner = expr(f"min(span ^ (start div {block_size})) AS owner")
    anchors = runs.groupBy("anchor").agg(owner, F.sum("places").alias("total"))
    owners = workspace.store(anchors.filter("total > 1").drop("total"))

    merged = runs.join(owners, "anchor").repartition("span").groupBy("span", "owner")
    merged = merged.agg(expr(_merge_ranges(overlap=min_length - 1)).alias("runs"))
    passages = workspace.store(merged.selectExpr("span", "owner", "inline(runs)"))
    workspace.free(runs, owners)

    shard_counts = passages.groupBy("owner").agg(
        expr(f"ceil(sum(end - start) / {shard_bytes}) AS shards")
    )
    skewed_owners = workspace.store(shard_counts.filter("shards > 1"))
    shard_sql = "if(shards IS NULL, xxhash64(owner) & -2, xxhash64(owner, pmod(xxhash64(span, start), shards)) | 1)"
    assignments = passages.join(skewed_owners, "owner", "left").groupBy("span")
    assignments = workspace.store(
        assignments.agg(
            expr(f"collect_list(struct({shard_sql} AS shard, start, end)) AS passages")
        )
    )
    workspace.free(passages, skewed_owners)
    return assignments


def _merge_ranges(overlap: int) -> str:
    """Build a SQL aggregate that merges ranges sharing at least ``overlap`` bytes. Ranges must not be strictly nested."""
    starts = f"filter(sorted, (r, at) -> at = 0 OR r.start + {overlap} > get(sorted, at - 1).end).start"
    ends = f"filter(sorted, (r, at) -> coalesce(get(sorted, at + 1).start + {overlap} > r.end, true)).end"
    merged = f"zip_with({starts}, {ends}, (first, last) -> struct(first AS start, last AS end))"
    return let("sorted", "sort_array(collect_set(struct(start, end)))", merged)


def _find_anchor_runs(batches: Batches, min_length: int, anchor_length: int) -> Batches:
    """Yield maximal runs of windows with the same ``anchor``. ``places`` counts its occurrences, capped at two."""
    for batch in batches:
        for chunk in chunk_by_bytes(batch["data"]):
            data = RaggedArray.of_bytes(batch["data"][chunk])
            hashes = _substring_hashes(data.values, anchor_length)
            positions = _leftmost_minima(hashes, min_length - anchor_length + 1)
            anchors = hashes.take(positions).view(np.int64)

            # Also split runs where windows start or stop crossing into the next span.
            span_ends = data.offsets[1:] - min_length + 1
            boundaries = sorted_distinct(
                np.concatenate([find_run_starts(anchors), data.offsets[:-1], span_ends])
            )
            starts = boundaries[:-1]
            ends = boundaries[1:]
            spans = data.owner_at(boundaries[:-1])
            runs = {
                "anchor": anchors[starts],
                "places": 1
                + (positions[starts] != positions[ends - 1]).astype(np.int32),
                "span": batch["span"][chunk].take(spans),
                "start": (starts - data.offsets[spans]).astype(np.int32),
                "end": (ends + min_length - 1 - data.offsets[spans]).astype(np.int32),
            }
            yield pa.record_batch(runs).filter(starts < span_ends[spans])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position by repeatedly combining the hashes of two halves."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < length:
        shift = min(covered, length - covered)
        combined = hashes[:-shift] * GOLDEN_RATIO
        combined ^= combined >> 29
        combined += hashes[shift:]
        hashes, covered = combined, covered + shift
    return mix64(hashes)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, comparing the top 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered = covered + shift
    return minima.astype(np.uint32)


def _find_duplicates_in_shards(batches: Batches, min_length: int) -> Batches:
    """Find duplicates in each shard. Small shards share one transform, which is safe because matching is exact."""
    for passages, boundaries in rebatch_by_group(batches, "shard"):
        shard_sizes = np.add.reduceat(
            pc.binary_length(passages["data"]).to_numpy(), boundaries[:-1]
        )
        for shards in chunk_by_weight(shard_sizes, CHUNK_BYTES):
            yield _find_duplicates_in_passages(
                passages[boundaries[shards.start] : boundaries[shards.stop]], min_length
            )


def _find_duplicates_in_passages(
    passages: pa.RecordBatch, min_length: int
) -> pa.RecordBatch:
    """Return runs of duplicate windows, plus runs (with ``data`` set) that still need a cross-shard comparison."""
    passages = passages.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    data = RaggedArray.of_bytes(passages["data"])
    offsets = passages["start"].to_numpy()
    is_new_document = np.zeros(len(passages), np.int64)
    is_new_document[
        find_run_starts(*(passages[name].to_numpy() for name in DOCUMENT_KEY))
    ] = 1

    # Positions that do not start a full window within their passage never count as an earlier occurrence.
    sentinel = np.iinfo(np.int64).max
    window_counts = np.maximum(data.lengths - min_length + 1, 0)
    window_starts = concat_ranges(data.offsets[:-1], window_counts)
    order = np.full(len(data.values) + 1, sentinel)
    order[window_starts] = concat_ranges(
        (np.cumsum(is_new_document) << 32) + offsets, window_counts
    )

    suffixes, group_starts = group_equal_windows(data.values, min_length)
    order = order.take(suffixes)
    earliest = np.minimum.reduceat(order, group_starts).repeat(
        np.diff(group_starts, append=len(order))
    )
    states = np.full(len(order), _SETTLED, np.int8)
    states[window_starts] = (
        np.where(passages["shard"].to_numpy() % 2, _OPEN, _SETTLED)
        .astype(np.int8)
        .repeat(window_counts)
    )
    states[suffixes.compress((order > earliest) & (order < sentinel))] = _REPEAT

    boundaries = sorted_distinct(
        np.concatenate([find_run_starts(states), data.offsets])
    )
    should_emit = states[boundaries[:-1]] != _SETTLED
    starts = boundaries[:-1][should_emit]
    ends = boundaries[1:][should_emit] + min_length - 1
    rows = data.owner_at(starts)
    shift = offsets[rows] - data.offsets[rows]
    unresolved_data = [
        data.values[a:b].tobytes() if states[a] == _OPEN else None
        for a, b in zip(starts, ends, strict=True)
    ]
    return pa.record_batch(
        {
            **{name: passages[name].take(rows) for name in DOCUMENT_KEY},
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
            "data": pa.array(unresolved_data, pa.binary()),
        }
    )
