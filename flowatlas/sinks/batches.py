"""An append-only output directory with atomic batch commits.

A job writes several related tables and may be interrupted at any point. Each attempt therefore writes to its own
directory and commits by creating one empty marker file in ``_committed/<number>/``. Readers resolve batches through
the markers and never see a partial batch. Nothing is overwritten, renamed or deleted, so the guarantee also holds
on object stores. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowatlas.storage import SharedPath, read_parquet


@dataclass(frozen=True)
class BatchFolder:
    """Stores batches in ``<root>/<number>.<label>.<attempt>/``, numbered from 1 in commit order.

    Appending a batch or reading the latest one does not require listing all earlier batches.
    """

    spark: SparkSession
    root: str

    def latest_label(self) -> str | None:
        """Return the label of the latest committed batch, or None if there are no commits."""
        batch_name = self._name(self._count())
        return batch_name and batch_name.split(".")[1]

    def paths(self, table: str) -> list[str]:
        """Return the path of ``table`` in each committed batch, oldest first."""
        return [
            f"{self.root}/{self._name(index + 1)}/{table}"
            for index in range(self._count())
        ]

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield a new batch directory and commit it if the block exits without an exception."""
        batch_no = self._count() + 1
        batch_name = f"{batch_no:08d}.{label}.{uuid.uuid4().hex[:12]}"
        yield f"{self.root}/{batch_name}"
        SharedPath(
            self.spark, f"{self.root}/_committed/{batch_no:08d}/{batch_name}"
        ).touch()

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read an append-only Parquet table across all committed batches."""
        return read_parquet(self.spark, self.paths(table), schema)

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a Parquet table that each batch writes in full."""
        batch_name = self._name(self._count())
        return read_parquet(
            self.spark,
            [f"{self.root}/{batch_name}/{table}"] if batch_name else [],
            schema,
        )

    def leave_note(self, batch_dir: str, key: str, metadata: dict) -> None:
        """Write JSON metadata to the in-progress batch for the next batch to read."""
        SharedPath(self.spark, f"{batch_dir}/{key}.json").write_text(
            json.dumps(metadata)
        )

    def latest_note(self, key: str) -> dict:
        """Return the latest committed batch's metadata for ``key``, or an empty dict if there are no commits."""
        name = self._name(self._count())
        return (
            json.loads(
                SharedPath(self.spark, f"{self.root}/{name}/{key}.json").read_text()
            )
            if name
            else {}
        )

    def _name(self, batch_no: int) -> str | None:
        return next(
            iter(
                SharedPath(self.spark, f"{self.root}/_committed/{batch_no:08d}").names()
            ),
            None,
        )

    def _count(self) -> int:
        """Count committed batches by exponential search, which relies on contiguous batch numbers."""
        upper_bound = 1
        while self._name(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._name(n),
            )
            - 1
        )
