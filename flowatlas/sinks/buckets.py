"""A hash-bucketed table that supports incremental batch updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from flowatlas.sinks.batches import BatchFolder
from flowatlas.storage import SharedPath, read_parquet

NUM_BUCKETS = 32


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned on ``key``, where each batch rewrites only the affected buckets.

    Each batch stores a manifest mapping every bucket to the batch that last wrote it, so a bucket never spans
    multiple batches. The first batch fixes the number of ``buckets``; aim for about 1 GB per bucket.
    """

    folder: BatchFolder
    name: str
    schema: str
    key: Sequence[str]
    buckets: int = NUM_BUCKETS

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the bucket IDs for the keys in ``df``."""
        return {bucket for (bucket,) in df.select(self._bucket()).distinct().collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read committed rows from the given buckets, or from all buckets by default."""
        paths = [
            f"{self.folder.root}/{batch_name}/{self.name}/bucket={bucket}"
            for bucket, batch_name in enumerate(self._homes())
            if batch_name and (buckets is None or bucket in buckets)
        ]
        return read_parquet(self.folder.spark, paths, self.schema)

    def replace(self, batch_dir: str, buckets: Collection[int], df: DataFrame) -> None:
        """Replace the contents of ``buckets`` with ``df``. Must be called once for every batch in the folder."""
        manifest = self._homes()
        path = f"{batch_dir}/{self.name}"
        if buckets:
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.parquet(path, partitionBy="bucket")
        written_partitions = set(SharedPath(self.folder.spark, path).names())
        for bucket in buckets:
            manifest[bucket] = (
                batch_dir.rpartition("/")[2]
                if f"bucket={bucket}" in written_partitions
                else None
            )
        self.folder.leave_note(batch_dir, self.name, {"homes": manifest})

    def _homes(self) -> list[str | None]:
        """Return the manifest: the name of the batch storing each bucket, or None for an empty bucket."""
        return self.folder.latest_note(self.name).get("homes", [None] * self.buckets)

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.key), lit(len(self._homes())))
