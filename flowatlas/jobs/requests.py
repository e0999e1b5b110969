"""Process a queue of conversion requests: validate their arguments, convert their exports and write the reports."""

from __future__ import annotations

import math
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from flowatlas.jobs.conversion import (
    ParsedExports,
    resolve_report_options,
    parsed_a,
    parsed_b,
)
from flowatlas.jobs.parallel import run_in_parallel
from flowatlas.operators.report_sets import ReportOptions
from flowatlas.operators.sparse_joins import build_bloom_filter_condition
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sinks.csv_reports import (
    HEADERS,
    get_headers,
    read_csv,
    apply_csv_headers,
    write_csv,
)
from flowatlas.sources import workflows
from flowatlas.sources.documents import IS_VALID
from flowatlas.storage import SharedPath, staged

# Partitioning by request would create millions of small files. Output is partitioned by shard instead,
# so looking up one request's records reads a single shard.
REQUESTS_PER_SHARD = 20_000
# Each shard is written by several tasks, but a request is never split across them.
_WRITERS_PER_SHARD = 8

_REQUEST_KEY = ("request_id", "bundle_name")
_OUTCOMES_SCHEMA = """request_id bigint, dialect string, export_id bigint, bundle_name string, status string,
    mappings bigint, records bigint, batch string, shard int"""

_IS_VALID = """(dialect IN ('A', 'B') AND export_id IS NOT NULL
    AND trim(bundle_name) != '' AND NOT contains(bundle_name, '/')) IS TRUE"""
_STATUS = f"""
    CASE WHEN NOT ({_IS_VALID}) THEN 'bad_request'
         WHEN is_sound IS NULL THEN 'no_export'
         WHEN NOT is_sound THEN 'bad_export'
         ELSE 'done' END"""


class RequestProcessor:
    """Processes conversion requests and stores their outcomes and reports in ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        requests_per_shard: int = REQUESTS_PER_SHARD,
        options: ReportOptions | None = None,
    ):
        self._spark = spark
        self._folder = BatchFolder(spark, output_dir)
        self._requests_per_shard = requests_per_shard
        self._options = resolve_report_options(self._folder, options)
        self._headers = {
            dialect: get_headers(dialect, self._options.number_steps)
            for dialect in HEADERS
        }

    def serve(
        self,
        requests: DataFrame,
        exports_a: DataFrame,
        exports_b: DataFrame,
        workflow_exports: DataFrame,
    ) -> None:
        """Process each request that has no outcome yet, deduplicating redeliveries from the queue.

        Only requested exports and their workflows are parsed, each once. The records are then written in full
        for every request, keyed by its id and bundle name, so requests never overwrite each other.
        """
        with (
            staged(
                requests.distinct().join(self._outcomes(), "request_id", "left_anti")
            ) as pending,
            staged(
                _get_workflow_connections(
                    requested_a := prefilter_requested_exports(exports_a, pending, "A"),
                    workflow_exports,
                )
            ) as connections,
            parsed_a(requested_a, connections, self._options) as dialect_a,
            parsed_b(
                prefilter_requested_exports(exports_b, pending, "B"), self._options
            ) as dialect_b,
            staged(self._decide(pending, dialect_a, dialect_b)) as request_statuses,
            self._folder.commit("requests") as batch_dir,
        ):
            accepted_requests = request_statuses.filter("status = 'done'")
            write_report = partial(self._deliver, accepted_requests, batch_dir)
            parsed_exports = dialect_b, dialect_a
            run_in_parallel(
                self._spark,
                [
                    partial(write_report, parsed, name)
                    for parsed in parsed_exports
                    for name in parsed.reports
                ],
            )
            self._folder.leave_note(batch_dir, "options", asdict(self._options))
            request_statuses.join(
                self._written_records(batch_dir), "request_id", "left"
            ).selectExpr(
                "request_id",
                "dialect",
                "export_id",
                "bundle_name",
                "status",
                "if(status = 'done', mappings, NULL) AS mappings",
                "if(status = 'done', coalesce(records, 0), NULL) AS records",
                f"'{batch_dir.rpartition('/')[2]}' AS batch",
                "shard",
            ).write.parquet(
                f"{batch_dir}/outcomes"
            )

    def outcomes(self) -> DataFrame:
        """Return each request with its ``status``: ``done``, ``bad_request``, ``no_export`` or ``bad_export``."""
        return self._outcomes().drop("batch", "shard")

    def reports(self, request_id: int, bundle_name: str) -> dict[str, DataFrame]:
        """Return one request's reports by name, with string columns named after the CSV headers."""
        matches_request = (col("request_id") == request_id) & (
            col("bundle_name") == bundle_name
        )
        outcome = (
            self._outcomes().filter(matches_request & (col("status") == "done")).first()
        )
        if outcome is None:
            raise KeyError(
                f"No bundle {bundle_name!r} was delivered for request {request_id}."
            )
        reports_by_name = {}
        for name, headers in self._headers[outcome.dialect].items():
            shard_dir = f"{self._folder.root}/{outcome.batch}/reports/{outcome.dialect}/{name}/shard={outcome.shard}"
            paths = [shard_dir] if SharedPath(self._spark, shard_dir).exists() else []
            reports_by_name[name] = (
                read_csv(self._spark, paths, [*_REQUEST_KEY, *headers])
                .filter(matches_request)
                .drop(*_REQUEST_KEY)
            )
        return reports_by_name

    def _outcomes(self) -> DataFrame:
        return self._folder.read_all("outcomes", _OUTCOMES_SCHEMA)

    def _decide(self, requests: DataFrame, *parsed_exports: ParsedExports) -> DataFrame:
        columns = (
            "dialect",
            "export_id",
            f"{IS_VALID} AS is_sound",
            "bigint(mapping_count) AS mappings",
        )
        exports = reduce(
            DataFrame.union,
            [parsed.files.selectExpr(*columns) for parsed in parsed_exports],
        )
        num_shards = max(1, math.ceil(requests.count() / self._requests_per_shard))
        return requests.join(exports, ["dialect", "export_id"], "left").selectExpr(
            "*",
            f"{_STATUS} AS status",
            f"pmod(hash(request_id), {num_shards}) AS shard",
        )

    def _deliver(
        self,
        accepted_requests: DataFrame,
        batch_dir: str,
        parsed: ParsedExports,
        report_name: str,
    ) -> None:
        request_keys = accepted_requests.filter(
            col("dialect") == parsed.dialect
        ).select("shard", *_REQUEST_KEY, "export_id")
        records = parsed.reports[report_name]()
        sort_columns = [
            column for column in ("mapping_no", "step_no") if column in records.columns
        ]
        request_records = request_keys.join(records, "export_id").select(
            "shard", *_REQUEST_KEY, *records.columns
        )
        writer_bucket = pmod(xxhash64("request_id"), lit(_WRITERS_PER_SHARD))
        sorted_records = request_records.repartition(
            "shard", writer_bucket
        ).sortWithinPartitions("shard", "request_id", *sort_columns)
        report = apply_csv_headers(
            sorted_records,
            ["shard", *_REQUEST_KEY, *self._headers[parsed.dialect][report_name]],
        )
        write_csv(
            report,
            f"{batch_dir}/reports/{parsed.dialect}/{report_name}",
            partition_by=["shard"],
        )

    def _written_records(self, batch_dir: str) -> DataFrame:
        """Count records per request from the output files, so outcomes reflect what can actually be read back."""
        request_id_dfs = [
            read_csv(
                self._spark,
                [f"{batch_dir}/reports/{dialect}/{name}"],
                [*_REQUEST_KEY, *headers],
            ).select("request_id")
            for dialect, headers_by_report in self._headers.items()
            for name, headers in headers_by_report.items()
        ]
        records = reduce(DataFrame.union, request_id_dfs).selectExpr(
            "bigint(request_id) AS request_id"
        )
        return records.groupBy("request_id").agg(count("*").alias("records"))


def prefilter_requested_exports(
    exports: DataFrame, requests: DataFrame, dialect: str
) -> DataFrame:
    """Select the exports referenced by valid requests, using a Bloom filter at scan time.

    A join would be exact, but would shuffle the text of all exports. False positives are dropped later,
    when reports are joined to requests.
    """
    return exports.filter(
        build_bloom_filter_condition(
            requests.filter(f"{_IS_VALID} AND dialect = '{dialect}'"), ["export_id"]
        )
    )


def _get_workflow_connections(
    exports_a: DataFrame, workflow_exports: DataFrame
) -> DataFrame:
    return workflows.parse_connections(
        workflow_exports.filter(
            build_bloom_filter_condition(exports_a, ["workflow_id"])
        )
    )
