"""Store all reports of both dialects in one table, the distributed equivalent of a workbook with a sheet per report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr

from flowatlas.jobs.conversion import ParsedExports, parsed_a, parsed_b
from flowatlas.jobs.parallel import run_in_parallel
from flowatlas.operators.report_sets import (
    DEFAULT_OPTIONS,
    JOINED_REPORTS,
    ReportOptions,
    to_records,
)
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sources import workflows
from flowatlas.storage import staged

_RECORDS_SCHEMA = """dialect string, report string, export_id bigint, mapping_no int, mapping_name string, row_no int,
    cells map<string, string>"""


class RecordTable:
    """A table in ``output_dir`` with one row per report record, partitioned by dialect and report."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = BatchFolder(spark, output_dir)

    def build(
        self,
        exports_a: DataFrame,
        exports_b: DataFrame,
        workflow_exports: DataFrame,
        options: ReportOptions = DEFAULT_OPTIONS,
    ) -> None:
        """Write a new version of the table from all valid exports."""
        with (
            staged(workflows.parse_connections(workflow_exports)) as connections,
            parsed_a(exports_a, connections, options, all_files=False) as staged_a,
            parsed_b(exports_b, options, all_files=False) as staged_b,
            self._folder.commit("build") as batch_dir,
        ):

            def write_partition(parsed: ParsedExports, name: str) -> None:
                path = f"{batch_dir}/records/dialect={parsed.dialect}/report={name}"
                to_records(
                    parsed.reports[name](), (parsed.dialect, name) in JOINED_REPORTS
                ).write.parquet(path)

            writes = [
                partial(write_partition, parsed, name)
                for parsed in (staged_a, staged_b)
                for name in parsed.reports
            ]
            run_in_parallel(self._folder.spark, writes)

    def records(self) -> DataFrame:
        """Read the latest version of the table. Null cells remain distinct from empty strings."""
        return self._folder.read_latest("records", _RECORDS_SCHEMA)

    def summary(self) -> DataFrame:
        """Return export, mapping and record counts and cell completeness metrics per dialect and report."""
        cells = "map_values(cells)"
        metrics = {
            "records": "1",
            "null_cells": f"size(cells) - size(array_compact({cells}))",
            "empty_cells": f"size(cells) - size(array_remove({cells}, ''))",
            "characters": f"length(array_join({cells}, ''))",
        }
        return (
            self.records()
            .groupBy("dialect", "report")
            .agg(
                count_distinct("export_id").alias("exports"),
                expr("count_if(row_no = 1) AS mappings"),
                *(
                    expr(f"sum({metric_expr}) AS {name}")
                    for name, metric_expr in metrics.items()
                ),
            )
        )
