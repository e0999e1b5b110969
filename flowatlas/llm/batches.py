"""Utilities for processing Arrow batches with NumPy in size-bounded chunks, and for broadcasting models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Kernels allocate several 64-bit arrays with one entry per input byte. At this size they fit in the CPU cache.
CHUNK_BYTES = 1 << 17
# Each Arrow batch has several off-heap copies. At Spark's default of 64 MiB, an executor can run out of memory.
BATCH_BYTES = 1 << 22

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in a flat array: list ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.of_lengths(
            lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes of a string or binary array. The array must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the parent list indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting unsigned integers as signed since Spark has no unsigned types."""
        signed = self.values.view(self.values.dtype.str.replace("u", "i"))
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), signed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes that cover ``texts``, without splitting any text."""
    return chunk_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunk_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    cumulative_weights = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] + max_weight,
                    side="right",
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so that no group spans batches, yielding each batch with its group offsets.

    This avoids the per-group overhead of ``applyInArrow`` on many small groups. The caller must bound the group size.
    """

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        return combined, np.append(
            find_run_starts(combined[key].to_numpy()), len(combined)
        )

    buffered = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield concat_with_offsets([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield concat_with_offsets(buffered)


def map_texts(
    texts: Column,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a non-null text column, returning a column of ``return_type``."""

    def run(batch: pa.Array) -> pa.Array:
        _use_system_allocator()
        return pa.concat_arrays(
            [kernel(batch[chunk]) for chunk in chunk_by_bytes(batch, chunk_bytes)]
        )

    _limit_batch_size(SparkSession.active())
    return arrow_udf(run, return_type)(texts)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``kernel`` with ``df.mapInArrow``, limiting batches to :data:`BATCH_BYTES`."""

    def run(batches: Batches) -> Batches:
        _use_system_allocator()
        return kernel(batches)

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object together with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


def _use_system_allocator() -> None:
    """Switch Arrow to the system allocator to reduce a worker's peak memory.

    Arrow's default pool retains freed memory, so NumPy and the tokenizer cannot reuse it.
    """
    pa.set_memory_pool(pa.system_memory_pool())


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. Spark reads the setting at execution time, so it must remain set for the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@dataclass(frozen=True)
class _PickledByValue:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
