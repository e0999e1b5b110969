"""Incrementally update the dialect A Target report as exports and workflows arrive in either order.

A stream-stream join cannot retract emitted rows, so targets are buffered in persistent state until their
workflow arrives. Each batch appends its finalized report rows to ``settled``. XML is only read once, and
finalized rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowatlas.operators import reports_a
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sinks.buckets import NUM_BUCKETS
from flowatlas.sources import dialect_a, workflows
from flowatlas.storage import create_empty_df, staged
from flowatlas.streaming import runner
from flowatlas.streaming.waiting import StreamJoinState

_MAPPING_SCHEMA = "export_id bigint, mapping_no int, mapping_name string"
_PENDING_TARGETS_SCHEMA = (
    f"{_MAPPING_SCHEMA}, workflow_id bigint, object_name string, target_object string"
)
_WORKFLOWS_SCHEMA = """workflow_id bigint, extensions array<struct<family: string, object_name: string, object_type: string,
    connection_name: string, connection_subtype: string>>"""
_REPORT_SCHEMA = f"""{_MAPPING_SCHEMA}, target_name string, connection_name string, source_type string, target_object string,
    create_at_runtime string"""


class StreamingTargetReport:
    """Maintains the Target report for all received exports in ``output_dir``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = NUM_BUCKETS
    ):
        self._folder = BatchFolder(spark, output_dir)
        self._room = StreamJoinState(
            self._folder,
            ["workflow_id"],
            _PENDING_TARGETS_SCHEMA,
            _WORKFLOWS_SCHEMA,
            buckets,
        )

    def start(
        self,
        exports_a: DataFrame,
        workflow_exports: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming both streams, or resume from the checkpoint."""
        targets = reports_a.extract_targets(
            dialect_a.mappings(exports_a, ["instances"])
        )
        workflows_df = workflows.scan(workflow_exports).select(
            "workflow_id", "extensions"
        )
        writer = targets.unionByName(workflows_df, allowMissingColumns=True).writeStream
        return runner.start_idempotent_stream(writer, self._folder, self._add, interval)

    def report(self) -> DataFrame:
        """Return the report as of the latest batch. Pending targets are included without a connection."""
        empty_connections = workflows.extract_connections(
            create_empty_df(self._folder.spark, _WORKFLOWS_SCHEMA)
        )
        pending_targets = reports_a.join_target_connections(
            self._room.waiting(), empty_connections
        )
        return self._folder.read_all("settled", _REPORT_SCHEMA).unionByName(
            pending_targets
        )

    def _add(self, batch_df: DataFrame, label: str) -> None:
        with staged(batch_df) as staged_df, self._folder.commit(label) as batch_dir:
            # Each workflow is delivered only once, so even an invalid one finalizes its pending targets.
            new_workflows = staged_df.filter("export_id IS NULL").select(
                "workflow_id", "extensions"
            )
            targets = staged_df.filter("export_id IS NOT NULL").drop("extensions")
            matched_targets, workflows_df = self._room.admit(
                batch_dir, targets.filter("workflow_id IS NOT NULL"), new_workflows
            )
            ready_targets = matched_targets.unionByName(
                targets.filter("workflow_id IS NULL")
            )
            reports_a.join_target_connections(
                ready_targets, workflows.extract_connections(workflows_df)
            ).write.parquet(f"{batch_dir}/settled")
