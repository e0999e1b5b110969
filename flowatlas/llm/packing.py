"""Split tokenized documents into pieces and pack them into training sequences with little padding."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from flowatlas.llm.batches import (
    Batches,
    broadcast,
    map_batches,
    chunk_by_bytes,
    concat_ranges,
)
from flowatlas.llm.documents import valid_utf8_text
from flowatlas.llm.packing_plan import Pattern, plan_patterns
from flowatlas.llm.tokenizing import ENCODING_CHUNK_BYTES, Tokenizer
from flowatlas.storage import materialize

SEQUENCE_LENGTH = 4096
# Maximum number of length buckets in a plan. A bucket width of 8 tokens averages 3.5 padding tokens per piece.
LENGTH_BUCKETS = 512
PATTERN_DEPTH = 3


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    seq_len: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``seq_len`` tokens.

    Returns one row per piece with ``doc_id``, ``start`` (token offset), ``length``, ``doc_tokens`` (document
    token count) and ``ids`` (binary, little-endian uint32).

    ``eos_id`` is appended to every document, so a null or empty text yields one token. Documents longer than
    ``seq_len`` are split every ``seq_len`` tokens. Duplicate rows and rows with a null id also produce pieces.
    """
    broadcast_tokenizer = broadcast(documents.sparkSession, tokenizer)

    def split_batches(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], ENCODING_CHUNK_BYTES):
                yield _tokenize_and_split_batch(
                    batch[chunk], broadcast_tokenizer.value, eos_id, seq_len
                )

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    return map_batches(
        texts,
        split_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(
    pieces: DataFrame, seq_len: int = SEQUENCE_LENGTH, max_depth: int = PATTERN_DEPTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Only ``length`` is required, between 1 and ``seq_len``. Other columns pass through and act as tie-breakers, so
    the result does not depend on input partitioning. The plan is built from a fixed-size length histogram, and
    the nth piece in each length bucket is assigned to the nth slot for that bucket.
    """
    spark = pieces.sparkSession
    width = next(
        size
        for size in range(-(-seq_len // LENGTH_BUCKETS), seq_len + 1)
        if seq_len % size == 0
    )
    piece = struct(pieces.drop("sequence_id", "offset")["*"]).alias("piece")
    partition_id = spark_partition_id().alias("part")
    bucketed = materialize(
        pieces.select(
            piece, partition_id, expr(f"(length + {width - 1}) div {width} AS steps")
        )
    )

    histogram = np.zeros(seq_len // width + 1, np.int64)
    valid_bucket = when(col("piece.length").between(1, seq_len), col("steps"))
    for bucket, count in bucketed.groupBy(valid_bucket).count().collect():
        if bucket is None:
            raise ValueError(f"{count} pieces have no length between 1 and {seq_len}.")
        histogram[bucket] = count

    ranked = _rank_within_length(bucketed, histogram)
    slots = _build_slot_table(spark, plan_patterns(histogram, max_depth))
    assigned = ranked.join(F.broadcast(slots), "steps").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div slots")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("steps"), "rank")
    offset = F.sum("piece.length").over(sequence_window) - col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, seq_len: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per sequence, with ``n_tokens`` and the piece ``offsets``.

    Each sequence is padded to ``seq_len`` with ``pad_id``, unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        expr("sum(length) AS n_tokens"),
    )
    pad_hex = pad_id.to_bytes(4, "little").hex()
    padding = f"unhex(repeat('{pad_hex}', int(if(bit_count(n_tokens) = 1, 0, {seq_len} - n_tokens))))"
    ids = f"concat(aggregate(pieces, X'', (before, piece) -> concat(before, piece.ids)), {padding}) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids, "n_tokens", "pieces.offset AS offsets"
    )


def _tokenize_and_split_batch(
    documents: pa.RecordBatch, tokenizer: Tokenizer, eos_id: int, seq_len: int
) -> pa.RecordBatch:
    encoded = tokenizer.encode(documents["text"])
    ids = np.insert(encoded.values, encoded.offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    doc_tokens = encoded.lengths + 1
    piece_counts = -(-doc_tokens // seq_len)
    doc_idx = np.repeat(np.arange(len(documents)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * seq_len
    lengths = np.minimum(doc_tokens[doc_idx] - starts, seq_len)
    offsets = np.concatenate([[0], np.cumsum(lengths * ids.itemsize)])
    binaries = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_idx),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
    )
    columns = [
        documents["doc_id"].take(doc_idx),
        starts,
        lengths,
        doc_tokens[doc_idx],
        binaries.cast(pa.binary()),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def _rank_within_length(bucketed: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each piece a zero-based rank within its length bucket.

    A bucket of ``n`` pieces is hashed into about ``sqrt(n)`` shards, which limits both shard size and shard count.
    Identical pieces hash to the same shard, so only their count per source partition (``part``) is shuffled to it.
    """
    n_shards = f"array({', '.join(map(str, np.sqrt(histogram).astype(int) + 1))})"
    sharded = bucketed.selectExpr(
        "*",
        "xxhash64(piece) AS lot",
        f"pmod(xxhash64(piece), {n_shards}[steps]) AS shard",
    )
    shard_key = ["steps", "shard"]
    run_key = ["steps", "shard", "lot", "part"]

    def offset(partition_cols: list[str], *order_cols: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(partition_cols).orderBy(*order_cols)
        ) - col("count")

    shards = materialize(
        sharded.groupBy(shard_key)
        .count()
        .select(*shard_key, offset(["steps"], "shard").alias("first"))
    )
    runs = sharded.groupBy(run_key).count().join(shards, shard_key)
    runs = materialize(
        runs.select(
            *run_key, (col("first") + offset(shard_key, "lot", "part")).alias("first")
        )
    )
    rank_in_run = row_number().over(Window.partitionBy(run_key).orderBy("lot")) - 1
    return sharded.join(runs, run_key).select(
        "piece", "steps", (col("first") + rank_in_run).alias("rank")
    )


def _build_slot_table(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Map the rank ranges of each length bucket to consecutive sequences, with ``slots`` pieces per sequence.

    A plan has at most three patterns per length bucket, so the table size is bounded regardless of input size.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        for bucket, slots in Counter(pattern).items():
            rows.append(
                (
                    bucket,
                    next_rank[bucket],
                    next_rank[bucket] + slots * n_sequences,
                    first_sequence,
                    slots,
                )
            )
            next_rank[bucket] += slots * n_sequences
        first_sequence += n_sequences
    names = ["steps", "first_rank", "end_rank", "first_sequence", "slots"]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(names)).T.copy()), names=names
        )
    )
