"""Queries that run a write job in a new subdirectory of shared storage and report on its output.

To choose the output directory, use the classes in :mod:`flowatlas.jobs` or the CLI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.jobs import conversion
from flowatlas.jobs.catalog import Catalog, CurrentCatalog
from flowatlas.jobs.record_table import RecordTable
from flowatlas.jobs.requests import RequestProcessor
from flowatlas.jobs.validation import Validation
from flowatlas.operators.catalog import mapping_sizes, register_temp_views
from flowatlas.operators.report_sets import ReportOptions
from flowatlas.plans import queries_a
from flowatlas.plans.inputs import STANDARD_PATH_LIMITS, read_delivered_files
from flowatlas.sinks.csv_reports import read_csv, write_csv
from flowatlas.sources.tables import read_table
from flowatlas.storage import new_temp_path

STANDARD_REPORT_OPTIONS = ReportOptions(**STANDARD_PATH_LIMITS)


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every input file, quarantine invalid files and return all validation results."""
    validation = Validation(spark, new_temp_path(spark, "validation"))
    validation.run(*read_delivered_files(spark, data_dir))
    return validation.verdicts()


def convert_exports_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the thirteen dialect A CSV reports and return their record counts per export."""
    exports, workflow_exports = (
        read_table(spark, data_dir, name) for name in ("exports_a", "workflow_exports")
    )
    output_dir = new_temp_path(spark, "bundles")
    bundle = conversion.convert_a(
        exports,
        workflow_exports,
        output_dir,
        "dialect_a",
        options=STANDARD_REPORT_OPTIONS,
    )
    return bundle.record_counts(with_zeros=True)


def convert_exports_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seventeen dialect B CSV reports and return their record counts per export."""
    exports = read_table(spark, data_dir, "exports_b")
    bundle = conversion.convert_b(
        exports,
        new_temp_path(spark, "bundles"),
        "dialect_b",
        options=STANDARD_REPORT_OPTIONS,
    )
    return bundle.record_counts()


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports for each queued request and return all outcomes."""
    processor = RequestProcessor(
        spark, new_temp_path(spark, "requests"), options=STANDARD_REPORT_OPTIONS
    )
    processor.serve(
        read_table(spark, data_dir, "run_requests"),
        *read_delivered_files(spark, data_dir),
    )
    return processor.outcomes()


def build_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports for both dialects to one long-format table and return a summary per report."""
    table = RecordTable(spark, new_temp_path(spark, "records"))
    table.build(*read_delivered_files(spark, data_dir), STANDARD_REPORT_OPTIONS)
    return table.summary()


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, register its tables as temp views and return their row counts per mapping."""
    catalog = Catalog(spark, new_temp_path(spark, "catalog"))
    catalog.build(*read_delivered_files(spark, data_dir))
    register_temp_views(catalog.tables())
    return mapping_sizes(spark)


def merge_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the catalog from all exports in monthly batches and return the current mappings."""
    catalog = CurrentCatalog(spark, new_temp_path(spark, "current"))
    catalog.backfill(
        read_table(spark, data_dir, "exports_a"),
        read_table(spark, data_dir, "exports_b"),
    )
    return catalog.mappings()


def expression_report_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dialect A Expression report to CSV and read it back."""
    report = queries_a.expression_report(spark, data_dir)
    output_dir = new_temp_path(spark, "expressions")
    write_csv(report, output_dir)
    df = read_csv(spark, [output_dir], report.columns)
    return df.withColumns(
        {
            "export_id": df.export_id.cast("bigint"),
            "mapping_no": df.mapping_no.cast("int"),
        }
    )
