"""Running daily counts of incoming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from flowatlas.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_date,
)
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sources import dialect_a, dialect_b
from flowatlas.sources.documents import IS_VALID
from flowatlas.streaming import runner

_COUNTS_SCHEMA = "dialect string, export_day date, files bigint, unsound_files bigint, late_files bigint, mappings bigint"


def compute_daily_counts(exports_a: DataFrame, exports_b: DataFrame) -> DataFrame:
    """Count total files, invalid files, late files and mappings per dialect and UTC export date.

    Supports streaming and batch DataFrames. A file with no export timestamp is counted under its arrival
    date. A file is late if it arrives more than a day after export. No watermark is used: the state is only
    one row per dialect and day, so every file is counted under its own date however late it arrives.
    """
    columns = ("dialect", "exported_at", "received_at", "status", "mapping_count")
    files_a = dialect_a.parse(exports_a, ()).select(*columns)
    files_b = dialect_b.parse(exports_b, ()).select(*columns)
    is_late = (
        expr(micros_between("exported_at", "received_at"))
        > SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return (
        files_a.unionByName(files_b)
        .groupBy(
            "dialect",
            expr(utc_date("coalesce(exported_at, received_at)")).alias("export_day"),
        )
        .agg(
            count("*").alias("files"),
            count_if(~expr(IS_VALID)).alias("unsound_files"),
            count_if(is_late).alias("late_files"),
            F.sum("mapping_count").alias("mappings"),
        )
    )


class DailyIntake:
    """Runs :func:`compute_daily_counts` on two export streams and writes the results to ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = BatchFolder(spark, output_dir)

    def start(
        self, exports_a: DataFrame, exports_b: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming aggregation, or resume it from its checkpoint."""

        def write_counts(counts: DataFrame, label: str) -> None:
            with self._folder.commit(label) as batch_dir:
                counts.write.parquet(f"{batch_dir}/counts")

        writer = compute_daily_counts(exports_a, exports_b).writeStream.outputMode(
            "complete"
        )
        return runner.start_idempotent_stream(
            writer, self._folder, write_counts, interval
        )

    def counts(self) -> DataFrame:
        """Return the counts as of the latest batch."""
        return self._folder.read_latest("counts", _COUNTS_SCHEMA)
