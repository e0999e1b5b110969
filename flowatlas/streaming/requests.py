"""Match streaming conversion requests to their exports as soon as both are available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from flowatlas.functions.dates import MICROS_PER_SECOND, micros_between
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sinks.buckets import NUM_BUCKETS
from flowatlas.storage import staged
from flowatlas.streaming import runner
from flowatlas.streaming.waiting import StreamJoinState

_EXPORT_KEY = ["dialect", "export_id"]
_REQUESTS_SCHEMA = (
    "request_id bigint, dialect string, export_id bigint, requested_at timestamp"
)
_EXPORTS_SCHEMA = (
    "dialect string, export_id bigint, file_path string, received_at timestamp"
)
_MATCHED_REQUESTS_SCHEMA = "request_id bigint, dialect string, export_id bigint, file_path string, wait_seconds bigint"


def match_requests(
    requests: DataFrame, exports_a: DataFrame, exports_b: DataFrame
) -> DataFrame:
    """Join deduplicated requests to their exports and compute the wait in whole seconds. No XML is read."""
    return _join_with_wait_seconds(
        _deduplicate_requests(requests), _union_exports(exports_a, exports_b)
    )


class StreamingRequestMatcher:
    """Streaming version of :func:`match_requests` that appends matches to a table in ``output_dir``.

    Either side of the join may arrive arbitrarily late, and a request may be redelivered at any time. The state
    therefore retains one copy of each export's path and timestamp, and the ID of each matched request.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = NUM_BUCKETS
    ):
        self._folder = BatchFolder(spark, output_dir)
        self._room = StreamJoinState(
            self._folder, _EXPORT_KEY, _REQUESTS_SCHEMA, _EXPORTS_SCHEMA, buckets
        )

    def start(
        self,
        requests: DataFrame,
        exports_a: DataFrame,
        exports_b: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, or resume it with the pending requests from a previous run."""
        combined_df = _deduplicate_requests(requests).unionByName(
            _union_exports(exports_a, exports_b), allowMissingColumns=True
        )
        return runner.start_idempotent_stream(
            combined_df.writeStream, self._folder, self._add, interval
        )

    def released(self) -> DataFrame:
        """Return the requests matched so far."""
        return self._folder.read_all("released", _MATCHED_REQUESTS_SCHEMA)

    def waiting(self) -> DataFrame:
        """Return the pending requests whose export has not arrived yet."""
        return self._room.waiting()

    def _add(self, batch_df: DataFrame, label: str) -> None:
        with staged(batch_df) as staged_df, self._folder.commit(label) as batch_dir:
            requests = staged_df.filter("request_id IS NOT NULL").drop(
                "file_path", "received_at"
            )
            exports = staged_df.filter("request_id IS NULL").drop(
                "request_id", "requested_at"
            )
            _join_with_wait_seconds(
                *self._room.admit(batch_dir, requests, exports)
            ).write.parquet(f"{batch_dir}/released")


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter(
        "dialect IN ('A', 'B') AND export_id IS NOT NULL AND request_id IS NOT NULL"
    )
    return valid_requests.select(
        "request_id", *_EXPORT_KEY, "requested_at"
    ).dropDuplicates(["request_id"])


def _union_exports(exports_a: DataFrame, exports_b: DataFrame) -> DataFrame:
    metadata_a, metadata_b = (
        exports.select(
            lit(dialect).alias("dialect"), "export_id", "file_path", "received_at"
        )
        for dialect, exports in (("A", exports_a), ("B", exports_b))
    )
    return metadata_a.unionByName(metadata_b)


def _join_with_wait_seconds(requests: DataFrame, exports: DataFrame) -> DataFrame:
    wait_expr = f"greatest({micros_between('requested_at', 'received_at')}, 0) div {MICROS_PER_SECOND}"
    matched = requests.join(exports, _EXPORT_KEY)
    return matched.selectExpr(
        "request_id", *_EXPORT_KEY, "file_path", f"{wait_expr} AS wait_seconds"
    )
