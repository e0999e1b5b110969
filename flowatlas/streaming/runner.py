"""Shared helpers for streaming jobs: checkpointing and idempotent micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowatlas.sinks.batches import BatchFolder


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a stream that triggers every ``interval``. If None, process the available data and stop.

    The checkpoint is stored inside the output folder so that both are always retained or deleted together.
    """
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    ).start()


def start_idempotent_stream(
    writer: DataStreamWriter,
    folder: BatchFolder,
    commit: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """:func:`start` a stream that calls ``commit(batch_df, label)`` for each micro-batch.

    Spark replays a batch if the query stopped after committing the output but before updating the checkpoint,
    so the commit is skipped when its label matches the latest one in ``folder``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"arrival-{batch_id}"
        if label == folder.latest_label():
            # Upstream stateful operators must still process every row to rebuild their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit(batch_df, label)

    return start(writer.foreachBatch(process_batch), folder.root, interval)
