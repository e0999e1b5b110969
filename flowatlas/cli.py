"""Command-line interface: ``python -m flowatlas <command> ...``."""

from __future__ import annotations

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowatlas.jobs import conversion
from flowatlas.jobs.catalog import Catalog, CurrentCatalog
from flowatlas.jobs.record_table import RecordTable
from flowatlas.jobs.requests import RequestProcessor
from flowatlas.jobs.validation import Validation
from flowatlas.operators.catalog import register_temp_views
from flowatlas.operators.report_sets import ReportOptions
from flowatlas.plans import collection, deliveries, queries_a, queries_b
from flowatlas.plans.inputs import read_delivered_files
from flowatlas.session import build_session
from flowatlas.sinks.buckets import NUM_BUCKETS
from flowatlas.sinks.csv_reports import write_csv
from flowatlas.sources import folder
from flowatlas.sources.tables import read_table, stream_table
from flowatlas.streaming.conversion import start_conversion_stream_b
from flowatlas.streaming.intake import DailyIntake
from flowatlas.streaming.requests import StreamingRequestMatcher
from flowatlas.streaming.target_report import StreamingTargetReport


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries keyed by module and function name, such as ``queries_a.main_report``."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": query
        for module in (queries_a, queries_b, collection, deliveries)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if getattr(args, "csv", None):
        write_csv(result, args.csv)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query."""
    return get_named_queries()[args.query](spark, args.tables)


def _convert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert a table of exports into a bundle of CSV reports, skipping those already there."""
    bundle_args = args.output, args.name, args.commit_every, _get_report_options(args)
    if args.dialect == "A":
        inputs = (
            read_table(spark, args.tables, name)
            for name in ("exports_a", "workflow_exports")
        )
        return _count_by_status(conversion.convert_a(*inputs, *bundle_args).ledger())
    return _count_by_status(
        conversion.convert_b(
            read_table(spark, args.tables, "exports_b"), *bundle_args
        ).ledger()
    )


def _convert_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert an XML file, or a folder of them: of dialect A if workflows are given, else of dialect B."""
    bundle_args = args.output, args.name, None, _get_report_options(args)
    if args.workflows:
        inputs = folder.read_with_workflows(spark, args.exports, args.workflows)
        return _count_by_status(conversion.convert_a(*inputs, *bundle_args).ledger())
    return _count_by_status(
        conversion.convert_b(
            folder.read_files(spark, args.exports), *bundle_args
        ).ledger()
    )


def _list_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the mappings in a folder of XML files of both dialects."""
    return folder.list_mappings(folder.read_files(spark, args.exports))


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check all delivered files and quarantine the unusable ones."""
    validation = Validation(spark, args.output)
    validation.run(*read_delivered_files(spark, args.tables))
    return _count_by_status(validation.verdicts())


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the conversion requests that have no outcome yet."""
    processor = RequestProcessor(spark, args.output, options=_get_report_options(args))
    processor.serve(
        read_table(spark, args.tables, "run_requests"),
        *read_delivered_files(spark, args.tables),
    )
    return _count_by_status(processor.outcomes())


def _records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store all reports of both dialects as one long table."""
    table = RecordTable(spark, args.output)
    table.build(
        *read_delivered_files(spark, args.tables),
        ReportOptions(args.max_hops, args.edge_filter),
    )
    return table.summary().orderBy("dialect", "report")


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Store the ten catalog tables."""
    Catalog(spark, args.output).build(*read_delivered_files(spark, args.tables))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query a stored catalog."""
    register_temp_views(Catalog(spark, args.catalog).tables())
    return spark.sql(args.statement)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of exports into the catalog of current mappings."""
    exports = (
        read_table(spark, args.tables, name) for name in ("exports_a", "exports_b")
    )
    CurrentCatalog(spark, args.output, args.buckets).merge(*exports)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on tables that are folders to which Parquet files are added."""

    def read_streams(*names: str) -> list[DataFrame]:
        return [
            stream_table(spark, f"{args.tables}/{name}.parquet", name) for name in names
        ]

    output_dir, interval = args.output, args.interval
    match args.job:
        case "conversion":
            bundle = conversion.Bundle(
                spark, output_dir, "arrivals", "B", _get_report_options(args)
            )
            query = start_conversion_stream_b(
                *read_streams("exports_b"), bundle, interval
            )
        case "intake":
            query = DailyIntake(spark, output_dir).start(
                *read_streams("exports_a", "exports_b"), interval
            )
        case "requests":
            matcher = StreamingRequestMatcher(spark, output_dir, args.buckets)
            query = matcher.start(
                *read_streams("run_requests", "exports_a", "exports_b"), interval
            )
        case _:
            target_report = StreamingTargetReport(spark, output_dir, args.buckets)
            query = target_report.start(
                *read_streams("exports_a", "workflow_exports"), interval
            )
    query.awaitTermination()


def _get_report_options(args: Namespace) -> ReportOptions | None:
    """Return the report options, or None if none were given so that an existing output keeps its stored options."""
    options = ReportOptions(args.max_hops, args.edge_filter, args.number_steps)
    return None if options == ReportOptions() else options


def _count_by_status(df: DataFrame) -> DataFrame:
    return df.groupBy("status").count().orderBy("status")


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "query": {
            "choices": get_named_queries(),
            "metavar": "query",
            "help": "one of: %(choices)s",
        },
        "dialect": {"choices": ["A", "B"]},
        "job": {"choices": ["conversion", "intake", "requests", "targets"]},
        "tables": {
            "help": "folder that holds exports_a.parquet and the other input tables"
        },
        "exports": {"help": "XML file, or folder of XML files"},
        "workflows": {
            "nargs": "?",
            "help": "workflow file for all exports, or folder of files named like theirs",
        },
        "output": {"help": "folder to write to"},
        "name": {"help": "name of the bundle, a folder within the output"},
        "catalog": {"help": "output folder of the catalog command"},
        "statement": {"help": "Spark SQL"},
        "--commit-every": {
            "choices": conversion.PERIODS,
            "help": "commit after each such period of arrivals",
        },
        "--interval": {
            "help": "keep running and look for files this often, such as '5 minutes'"
        },
        "--csv": {
            "help": "write the whole result to this new folder instead of showing its start"
        },
        "--max-hops": {
            "type": int,
            "help": "leave paths of more links than this out of the Main report",
        },
        "--edge-filter": {
            "help": "SQL condition on src and dst for the links that the Main report follows"
        },
        "--number-steps": {
            "action": "store_true",
            "help": "add the column step_no to the Main report's files",
        },
        "--buckets": {
            "type": int,
            "default": NUM_BUCKETS,
            "help": "parts of the stored state, fixed by the first batch",
        },
    }
    limit_flags = "--max-hops --edge-filter"
    commands = {
        "query": (_query, "query tables --csv"),
        "convert": (
            _convert,
            f"dialect tables output name --commit-every {limit_flags} --number-steps",
        ),
        "convert-files": (
            _convert_files,
            f"exports output name workflows {limit_flags} --number-steps",
        ),
        "list-files": (_list_files, "exports --csv"),
        "validate": (_validate, "tables output"),
        "answer-requests": (_serve, f"tables output {limit_flags} --number-steps"),
        "records": (_records, f"tables output {limit_flags}"),
        "catalog": (_catalog, "tables output"),
        "sql": (_sql, "catalog statement --csv"),
        "merge": (_merge, "tables output --buckets"),
        "follow": (
            _follow,
            f"job tables output --interval --buckets {limit_flags} --number-steps",
        ),
    }
    parser = argparse.ArgumentParser(
        "flowatlas", description="Reports and lineage for ETL mapping exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--rows", type=int, default=40, help="most rows to show")
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
