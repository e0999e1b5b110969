"""Tests for the streaming jobs, restarting each query between input batches."""

import pyarrow.parquet as pq
import pytest

from flowatlas.jobs.conversion import Bundle
from flowatlas.session import DEFAULT_SPARK_CONF
from flowatlas.sources.tables import read_table, stream_table
from flowatlas.streaming.conversion import start_conversion_stream_b
from flowatlas.streaming.intake import DailyIntake
from flowatlas.streaming.requests import StreamingRequestMatcher, match_requests
from flowatlas.streaming.target_report import StreamingTargetReport
from tests.documents import make_arrow_table, export_a, mapping_a, workflow
from tests.model import deliveries as model
from tests.model import queries_a as model_a
from tests.rows import assert_rows_equal, collect_tuples


class StreamingHarness:
    """Write input files to per-table landing directories and run a streaming query after each batch."""

    def __init__(self, spark, root, start, *names):
        self.root, self.names = root, names
        for table_name in names:
            (root / table_name).mkdir()
        self.run = lambda: start(
            *(
                stream_table(spark, str(root / table_name), table_name)
                for table_name in names
            )
        ).awaitTermination()

    def add(self, table_name, arrow_table):
        pq.write_table(
            arrow_table,
            self.root
            / table_name
            / f"{len(list((self.root / table_name).iterdir()))}.parquet",
        )

    def replay(self, corpus):
        """Ingest the tables in two batches, reprocessing the first to simulate a crash just before its commit."""
        for batch_index in (0, 1):
            for table_name in self.names:
                arrow_table = pq.read_table(f"{corpus.path}/{table_name}.parquet")
                self.add(
                    table_name,
                    arrow_table.take(list(range(batch_index, len(arrow_table), 2))),
                )
            self.run()
            if batch_index == 0:
                for commit_file in self.root.rglob("_checkpoint/commits/*"):
                    commit_file.unlink()


@pytest.fixture(params=["default", "recommended"])
def state_store(request, settings):
    if request.param == "recommended":
        settings(
            {
                key: value
                for key, value in DEFAULT_SPARK_CONF.items()
                if "stateStore" in key
            }
        )


def test_conversion_writes_each_export_exactly_once(spark, dirty, tmp_path):
    bundle = Bundle(spark, str(tmp_path), "out", "B")
    StreamingHarness(
        spark,
        tmp_path,
        lambda exports_df: start_conversion_stream_b(exports_df, bundle),
        "exports_b",
    ).replay(dirty)
    assert_rows_equal(bundle.record_counts(), model.convert_exports_b(dirty))
    invalid_ids = [
        (file.export_id,) for file in dirty.tables["exports_b"] if file.root is None
    ]
    assert_rows_equal(collect_tuples(bundle.quarantine(), "file_id"), invalid_ids)


@pytest.mark.usefixtures("state_store")
def test_daily_counts_survive_a_restart(spark, dirty, tmp_path):
    intake = DailyIntake(spark, str(tmp_path / "out"))
    StreamingHarness(spark, tmp_path, intake.start, "exports_a", "exports_b").replay(
        dirty
    )
    assert_rows_equal(intake.counts(), model.daily_intake(dirty))


@pytest.mark.usefixtures("state_store")
def test_pending_requests_survive_a_restart_and_are_released_exactly_once(
    spark, dirty, tmp_path
):
    table_names = ("run_requests", "exports_a", "exports_b")
    matcher = StreamingRequestMatcher(spark, str(tmp_path / "out"))
    StreamingHarness(spark, tmp_path, matcher.start, *table_names).replay(dirty)
    assert_rows_equal(matcher.released(), model.released_requests(dirty))
    assert_rows_equal(
        matcher.released(),
        match_requests(
            *(read_table(spark, dirty.path, table_name) for table_name in table_names)
        ).collect(),
    )


def test_hot_key_export_is_stored_once_and_releases_pending_requests(spark, tmp_path):
    def list_written_bucket_tables(version):
        return sorted(
            path.parent.name
            for path in tmp_path.glob(f"out/0000000{version}.*/*/bucket=*")
        )

    matcher = StreamingRequestMatcher(spark, str(tmp_path / "out"), buckets=8)
    harness = StreamingHarness(
        spark, tmp_path, matcher.start, "run_requests", "exports_a", "exports_b"
    )
    requested_ids = [1] * 30_000 + list(range(2, 202))
    harness.add(
        "run_requests",
        make_arrow_table(
            "run_requests",
            [{"dialect": "A", "export_id": export_id} for export_id in requested_ids],
        ),
    )
    harness.run()
    harness.add("exports_a", make_arrow_table("exports_a", [None]))
    harness.run()
    assert (matcher.released().count(), matcher.waiting().count()) == (30_000, 200)
    assert list_written_bucket_tables(1) == [
        "waiting"
    ] * 8 and list_written_bucket_tables(2) == ["partners", "waiting"]
    assert spark.read.parquet(*map(str, tmp_path.glob("out/*/partners"))).count() == 1


def test_streaming_target_report_matches_batch_report(spark, dirty, tmp_path):
    streaming_report = StreamingTargetReport(spark, str(tmp_path / "out"))
    StreamingHarness(
        spark, tmp_path, streaming_report.start, "exports_a", "workflow_exports"
    ).replay(dirty)
    assert_rows_equal(streaming_report.report(), model_a.target_report(dirty))


def test_target_is_emitted_immediately_and_updated_when_workflow_arrives(
    spark, tmp_path
):
    def ingest_and_collect_report(table_name, row):
        harness.add(table_name, make_arrow_table(table_name, [row]))
        harness.run()
        return sorted(
            collect_tuples(streaming_report.report(), "export_id", "connection_name")
        )

    streaming_report = StreamingTargetReport(spark, str(tmp_path / "out"))
    harness = StreamingHarness(
        spark, tmp_path, streaming_report.start, "exports_a", "workflow_exports"
    )
    export = {"workflow_id": 7, "xml": export_a(mapping_a("sq tgt"))}
    assert ingest_and_collect_report("exports_a", export) == [(1, None)]
    assert ingest_and_collect_report(
        "workflow_exports", {"workflow_id": 7, "xml": workflow(tgt="dwh")}
    ) == [(1, "dwh")]
    assert ingest_and_collect_report("exports_a", export | {"export_id": 2}) == [
        (1, "dwh"),
        (2, "dwh"),
    ]
