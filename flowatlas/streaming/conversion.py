"""Convert dialect B exports as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowatlas.jobs.conversion import Bundle, parsed_b
from flowatlas.streaming import runner


def start_conversion_stream_b(
    exports: DataFrame, bundle: Bundle, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming export's records to the bundle's reports exactly once, and quarantine invalid exports.

    Each export is processed independently, so the stream is stateless and needs no late data handling.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with parsed_b(batch_df, bundle.options) as parsed:
            bundle.add(parsed, label)

    return runner.start_idempotent_stream(
        exports.writeStream, bundle.folder, process_batch, interval
    )
