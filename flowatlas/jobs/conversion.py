"""Convert mapping exports into a named bundle of CSV reports.

Each export is parsed once into a staging table, from which all reports are written in parallel. A bundle
tracks processed exports in a ledger, so rerunning a conversion or resuming an interrupted one only
processes the missing exports.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    percentile_approx,
    trunc,
)

from flowatlas.functions.dates import utc_date, within_utc_days
from flowatlas.jobs.parallel import run_in_parallel
from flowatlas.jobs.validation import QUARANTINE_SCHEMA, get_quarantine_rows
from flowatlas.operators import lineage_a, lineage_b
from flowatlas.operators.report_sets import (
    PARTS_A,
    ReportOptions,
    ReportSet,
    build_reports_a,
    build_reports_b,
)
from flowatlas.sinks.batches import BatchFolder
from flowatlas.sinks.csv_reports import (
    get_headers,
    read_csv,
    apply_csv_headers,
    write_csv,
)
from flowatlas.sources import dialect_a, dialect_b, workflows
from flowatlas.sources.documents import IS_VALID, filter_mapping_rows
from flowatlas.storage import staged

PERIODS = ("week", "month", "quarter", "year")

_LEDGER_SCHEMA = "export_id bigint, file_path string, status string, run_no int"
_IDS_PER_CHUNK = 4_000_000


@dataclass(frozen=True)
class ParsedExports:
    """Parsed exports of one dialect: one row per export in ``files``, and their ``reports``."""

    dialect: str
    files: DataFrame
    reports: ReportSet


@contextmanager
def parsed_a(
    exports: DataFrame,
    connections: DataFrame,
    options: ReportOptions,
    all_files: bool = True,
) -> Iterator[ParsedExports]:
    """Parse and stage dialect A exports, with their ports indexed, for the duration of the ``with`` block.

    If ``all_files`` is false, files without mappings are filtered out so that no report has to scan them.
    """
    with staged(
        lineage_a.index_ports(
            _filter_for_staging(dialect_a.scan(exports, PARTS_A), all_files)
        )
    ) as scanned:
        yield ParsedExports(
            dialect_a.NAME,
            _files(scanned),
            build_reports_a(filter_mapping_rows(scanned), connections, options),
        )


@contextmanager
def parsed_b(
    exports: DataFrame, options: ReportOptions, all_files: bool = True
) -> Iterator[ParsedExports]:
    """Like :func:`parsed_a`, for dialect B exports with their ports resolved."""
    with staged(
        lineage_b.resolve_ports(
            _filter_for_staging(dialect_b.compact_scan(exports), all_files)
        )
    ) as scanned:
        yield ParsedExports(
            dialect_b.NAME,
            _files(scanned),
            build_reports_b(filter_mapping_rows(scanned), options),
        )


def resolve_report_options(
    folder: BatchFolder, requested: ReportOptions | None
) -> ReportOptions:
    """Return the report options for ``folder``, reusing any stored ones and raising if ``requested`` conflicts."""
    stored = folder.latest_note("options")
    if stored and requested and stored != asdict(requested):
        raise ValueError(
            f"The reports in {folder.root} were made with other options: {stored}."
        )
    return requested or ReportOptions(**stored)


class Bundle:
    """Conversion output for one dialect, stored in ``<output_dir>/<name>/``.

    Each batch contains a folder of CSV files per report in ``reports/``, the invalid exports in
    ``quarantine/``, and the list of all its exports in ``ledger/``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        dialect: str,
        options: ReportOptions | None = None,
    ):
        if name.strip(" ") in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} cannot be the name of a folder.")
        self.folder = BatchFolder(spark, f"{output_dir}/{name}")
        if self.folder.latest_note("run").get("dialect", dialect) != dialect:
            raise ValueError(f"The bundle {name!r} holds reports of the other dialect.")
        self.options = resolve_report_options(self.folder, options)
        self.headers = get_headers(dialect, self.options.number_steps)

    def runs(self) -> int:
        """Return the number of runs that have committed batches."""
        return self.folder.latest_note("run").get("number", 0)

    def add(self, parsed: ParsedExports, run: str) -> None:
        """Atomically commit one batch for the run labelled ``run``. Nothing is visible if the write fails."""
        run_no = self.runs() + (run != self.folder.latest_label())
        status_expr = f"if({IS_VALID}, 'converted', 'rejected')"
        ledger = parsed.files.selectExpr(
            "export_id", "file_path", f"{status_expr} AS status", f"{run_no} AS run_no"
        )
        rejected = get_quarantine_rows(
            parsed.files, f"exports_{parsed.dialect.lower()}"
        )

        with self.folder.commit(run) as batch_dir:

            def write_report(name: str) -> None:
                write_csv(
                    apply_csv_headers(parsed.reports[name](), self.headers[name]),
                    f"{batch_dir}/reports/{name}",
                )

            writes = [partial(write_report, name) for name in parsed.reports]
            writes.append(partial(ledger.write.parquet, f"{batch_dir}/ledger"))
            writes.append(partial(rejected.write.parquet, f"{batch_dir}/quarantine"))
            run_in_parallel(self.folder.spark, writes)
            self.folder.leave_note(
                batch_dir, "run", {"dialect": parsed.dialect, "number": run_no}
            )
            self.folder.leave_note(batch_dir, "options", asdict(self.options))

    def report(self, name: str) -> DataFrame:
        """Read all records of one report as string columns named after its CSV headers."""
        return read_csv(
            self.folder.spark, self.folder.paths(f"reports/{name}"), self.headers[name]
        )

    def ledger(self) -> DataFrame:
        """Return each processed export with its file path, status (``converted`` or ``rejected``) and ``run_no``."""
        return self.folder.read_all("ledger", _LEDGER_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected exports, with the rejection reason and raw content."""
        return self.folder.read_all("quarantine", QUARANTINE_SCHEMA)

    def record_counts(self, with_zeros: bool = False) -> DataFrame:
        """Count the records in the written files per export and report; ``with_zeros`` also lists empty reports."""
        record_dfs = [
            self.report(name).selectExpr(
                "bigint(export_id) AS export_id", f"'{name}' AS report", "1 AS records"
            )
            for name in self.headers
        ]
        if with_zeros:
            converted = self.ledger().filter("status = 'converted'")
            record_dfs.append(
                converted.select("export_id", explode(lit(list(self.headers))), lit(0))
            )
        return (
            reduce(DataFrame.union, record_dfs)
            .groupBy("export_id", "report")
            .agg(F.sum("records").alias("row_count"))
        )

    def progress(self) -> DataFrame:
        """Return each export's ``status`` and ``run_no`` from the ledger, with its total ``records`` written."""
        totals = (
            self.record_counts()
            .groupBy("export_id")
            .agg(F.sum("row_count").alias("records"))
        )
        return (
            self.ledger()
            .drop("file_path")
            .join(totals, "export_id", "left")
            .fillna({"records": 0})
        )


def convert_a(
    exports: DataFrame,
    workflow_exports: DataFrame,
    output_dir: str,
    bundle_name: str,
    commit_every: str | None = None,
    options: ReportOptions | None = None,
) -> Bundle:
    """Write the thirteen reports for each dialect A export that is not yet in the bundle.

    A missing or invalid workflow only leaves connections empty. If ``commit_every`` is one of
    :data:`PERIODS`, the exports received in each period are committed together, oldest first, so that
    an interrupted run loses at most one period's work. Without ``options``, a new bundle has no path length
    limit for its Main reports, and an existing bundle keeps its stored options.
    """
    bundle = Bundle(
        exports.sparkSession, output_dir, bundle_name, dialect_a.NAME, options
    )
    run_name = _next_run_name(bundle)
    with staged(workflows.parse_connections(workflow_exports)) as connections:
        for pending in _iter_pending_by_period(exports, bundle, commit_every):
            with parsed_a(pending, connections, bundle.options) as parsed:
                bundle.add(parsed, run_name)
    return bundle


def convert_b(
    exports: DataFrame,
    output_dir: str,
    bundle_name: str,
    commit_every: str | None = None,
    options: ReportOptions | None = None,
) -> Bundle:
    """Like :func:`convert_a`, but write up to seventeen reports for each dialect B export."""
    bundle = Bundle(
        exports.sparkSession, output_dir, bundle_name, dialect_b.NAME, options
    )
    run_name = _next_run_name(bundle)
    for pending in _iter_pending_by_period(exports, bundle, commit_every):
        with parsed_b(pending, bundle.options) as parsed:
            bundle.add(parsed, run_name)
    return bundle


def _filter_for_staging(scanned: DataFrame, all_files: bool) -> DataFrame:
    return scanned if all_files else scanned.filter("mapping_no IS NOT NULL")


def _files(scanned: DataFrame) -> DataFrame:
    return scanned.filter("mapping_no = 1 OR mapping_no IS NULL")


def _next_run_name(bundle: Bundle) -> str:
    return f"run-{bundle.runs() + 1}"


def _iter_pending_by_period(
    exports: DataFrame, bundle: Bundle, period: str | None
) -> Iterator[DataFrame]:
    """Yield the exports that are not in the ledger, one period at a time.

    Only ids and timestamps are used to find them, so file contents are never shuffled.
    """
    if period not in (None, *PERIODS):
        raise ValueError(f"Choose a period from {PERIODS}, not {period!r}.")
    if period is None and not bundle.runs():
        yield exports
        return
    ledger = bundle.ledger()
    dates_df = exports.selectExpr(
        "export_id", f"{utc_date('received_at')} AS day"
    ).join(ledger, "export_id", "left")
    date_ranges = dates_df.groupBy(*([trunc("day", period)] if period else [])).agg(
        expr("min(day) FILTER (WHERE run_no IS NULL) AS first"),
        expr("max(day) FILTER (WHERE run_no IS NULL) AS last"),
        expr("max(day) FILTER (WHERE run_no IS NOT NULL) AS last_finished"),
    )
    for date_range in sorted(
        date_ranges.filter("first IS NOT NULL").collect(), key=lambda row: row.first
    ):
        period_exports = exports.filter(
            within_utc_days("received_at", date_range.first, date_range.last)
        )
        if (
            date_range.last_finished is None
            or date_range.last_finished < date_range.first
        ):
            yield period_exports
        else:
            yield from iter_pending_chunks(period_exports, ledger)


def iter_pending_chunks(
    exports: DataFrame, ledger: DataFrame, part_size: int = _IDS_PER_CHUNK
) -> Iterator[DataFrame]:
    """Yield the exports not in ``ledger`` in ranges of about ``part_size`` ids, so that the ids can be broadcast."""
    with staged(
        exports.select("export_id").join(ledger, "export_id", "left_anti")
    ) as pending_ids:
        num_chunks = max(1, math.ceil(pending_ids.count() / part_size))
        quantiles = [(i + 1) / num_chunks for i in range(num_chunks)]
        upper_bounds = (
            pending_ids.agg(
                percentile_approx("export_id", quantiles, 100 * num_chunks)
            ).first()[0]
            or []
        )
        for start, end in pairwise([None, *sorted(set(upper_bounds))]):
            in_range = f"export_id <= {end}" + (
                "" if start is None else f" AND export_id > {start}"
            )
            yield exports.filter(in_range).join(
                broadcast(pending_ids.filter(in_range)), "export_id", "left_semi"
            )
