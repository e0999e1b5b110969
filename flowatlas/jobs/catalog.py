"""Persisted catalogs: all exports flattened into ten tables, and the current mappings of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc

from flowatlas.functions.dates import utc_date, within_utc_days
from flowatlas.jobs.parallel import write_tables
from flowatlas.jobs.validation import QUARANTINE_SCHEMA, get_quarantine_rows
from flowatlas.operators.catalog import TABLE_SCHEMAS, build_catalog_tables
from flowatlas.operators.report_sets import PARTS_A
from flowatlas.operators.versions import (
    FILE_KEY,
    VERSION_ORDER_COLUMNS,
    filter_latest_exports,
)
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sinks.buckets import NUM_BUCKETS, BucketedTable
from flowatlas.sources import dialect_a, dialect_b, workflows
from flowatlas.sources.documents import IS_VALID, filter_mapping_rows
from flowatlas.storage import staged

_CURRENT_SCHEMA = """dialect string, file_path string, exported_at timestamp, export_id bigint, mapping_no int,
    mapping_name string, transformations bigint"""


class Catalog:
    """The tables of :mod:`flowatlas.operators.catalog`, stored in ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = BatchFolder(spark, output_dir)

    def build(
        self, exports_a: DataFrame, exports_b: DataFrame, workflow_exports: DataFrame
    ) -> None:
        """Write a new version of all tables, parsing each file once. Invalid files are quarantined."""
        with (
            staged(dialect_a.scan(exports_a, PARTS_A)) as scanned_a,
            staged(dialect_b.compact_scan(exports_b)) as scanned_b,
            staged(workflows.scan(workflow_exports)) as scanned_workflows,
            self._folder.commit("build") as batch_dir,
        ):
            connections = workflows.extract_connections(scanned_workflows)
            tables = build_catalog_tables(
                filter_mapping_rows(scanned_a),
                filter_mapping_rows(scanned_b),
                connections,
            )
            tables["quarantine"] = (
                get_quarantine_rows(scanned_a, "exports_a")
                .union(get_quarantine_rows(scanned_b, "exports_b"))
                .union(get_quarantine_rows(scanned_workflows, "workflow_exports"))
            )
            write_tables(tables, batch_dir)

    def tables(self) -> dict[str, DataFrame]:
        """Return the latest version of each table, keyed by name."""
        return {
            name: self._folder.read_latest(name, schema)
            for name, schema in TABLE_SCHEMAS.items()
        }

    def quarantine(self) -> DataFrame:
        """Return the files rejected by the latest build, with the rejection reason and raw content."""
        return self._folder.read_latest("quarantine", QUARANTINE_SCHEMA)


class CurrentCatalog:
    """The mappings from the latest valid export of each file, maintained incrementally in ``output_dir``.

    An export without mappings is stored as a tombstone row with a null mapping, so that a
    late-arriving older export cannot restore deleted mappings.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = NUM_BUCKETS
    ):
        self._table = BucketedTable(
            BatchFolder(spark, output_dir),
            "mappings",
            _CURRENT_SCHEMA,
            FILE_KEY,
            buckets,
        )

    def merge(self, exports_a: DataFrame, exports_b: DataFrame) -> None:
        """Upsert and delete mappings from a batch of exports, writing a new version.

        Only the batch's XML is read, and only the affected buckets are rewritten. Merges are idempotent and
        order-independent, and readers see the previous version until the new one is committed.
        """
        count_expr = "bigint(array_size(transformations)) AS transformations"
        updates_a, updates_b = (
            dialect.scan(exports, ["transformations"])
            .filter(IS_VALID)
            .selectExpr(
                *FILE_KEY,
                *VERSION_ORDER_COLUMNS,
                "mapping_no",
                "mapping_name",
                count_expr,
            )
            for dialect, exports in ((dialect_a, exports_a), (dialect_b, exports_b))
        )
        with (
            staged(updates_a.union(updates_b)) as updates,
            self._table.folder.commit("merge") as batch_dir,
        ):
            buckets = self._table.buckets_of(updates)
            self._table.replace(
                batch_dir,
                buckets,
                filter_latest_exports(
                    self._table.read(buckets).unionByName(updates)
                ).distinct(),
            )

    def backfill(self, exports_a: DataFrame, exports_b: DataFrame) -> None:
        """Merge historical exports in one batch per UTC month of ``received_at``, oldest first."""
        received_times = exports_a.select("received_at").union(
            exports_b.select("received_at")
        )
        day = expr(utc_date("received_at"))
        for _, start, end in sorted(
            received_times.groupBy(trunc(day, "month"))
            .agg(F.min(day), F.max(day))
            .collect()
        ):
            month_filter = within_utc_days("received_at", start, end)
            self.merge(exports_a.filter(month_filter), exports_b.filter(month_filter))

    def mappings(self) -> DataFrame:
        """Return one row per current mapping, with its transformation count."""
        return (
            self._table.read()
            .filter("mapping_no IS NOT NULL")
            .select(
                *FILE_KEY, "mapping_no", "mapping_name", "export_id", "transformations"
            )
        )
