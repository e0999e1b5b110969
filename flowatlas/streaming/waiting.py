"""Buffer rows from one stream, with no timeout, until a matching row arrives in another."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from flowatlas.jobs.parallel import run_in_parallel
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sinks.buckets import BucketedTable


class StreamJoinState:
    """State for a stream-stream join, stored as two bucketed tables in ``folder``.

    Without a watermark, Spark's built-in stream-stream join would retain every row indefinitely and send all rows of
    a hot key to one task. Here each right-side row is stored once, and left-side rows only until they are matched.
    Each batch reads only the buckets for its keys and uses batch joins, which adaptive query execution can split.
    """

    def __init__(
        self,
        folder: BatchFolder,
        key: Sequence[str],
        left_schema: str,
        right_schema: str,
        buckets: int,
    ):
        self._key = list(key)
        self._rows = BucketedTable(folder, "waiting", left_schema, key, buckets)
        self._partners = BucketedTable(folder, "partners", right_schema, key, buckets)

    def waiting(self) -> DataFrame:
        """Return the left-side rows that are still unmatched."""
        return self._rows.read()

    def admit(
        self, batch_dir: str, new_left_df: DataFrame, new_right_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge new, already materialized rows into the join state and write it to ``batch_dir``.

        Returns the newly matched left-side rows and a right-side DataFrame that includes their matches.
        """
        updated_right_buckets = self._partners.buckets_of(new_right_df)
        affected_buckets = updated_right_buckets | self._rows.buckets_of(new_left_df)
        left_df = self._rows.read(affected_buckets).unionByName(new_left_df)
        right_df = self._partners.read(affected_buckets).unionByName(new_right_df)
        writes = [
            partial(
                self._partners.replace,
                batch_dir,
                updated_right_buckets,
                self._partners.read(updated_right_buckets).unionByName(new_right_df),
            ),
            partial(
                self._rows.replace,
                batch_dir,
                affected_buckets,
                left_df.join(right_df, self._key, "left_anti"),
            ),
        ]
        run_in_parallel(left_df.sparkSession, writes)
        return left_df.join(right_df, self._key, "left_semi"), right_df
