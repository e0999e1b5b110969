"""Report definitions for each dialect, and conversion of reports to a common record schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, concat_ws, expr, row_number

from flowatlas.nested import MAPPING_KEY, prune_struct_fields
from flowatlas.operators import build_order, lineage_a, lineage_b, reports_a, reports_b
from flowatlas.sources import dialect_b

# Maps each report name to a builder function, so that a job can plan and run the reports concurrently.
ReportSet = Mapping[str, Callable[[], DataFrame]]

# The parts of a dialect A export that its reports require. Dialect B reports require all parts.
PARTS_A = ("transformations", "groups", "settings", "ports", "instances", "connectors")
# The (dialect, name) of each report that joins with workflow data. No other report requires a shuffle.
JOINED_REPORTS = {("A", "Source"), ("A", "Target")}


@dataclass(frozen=True)
class ReportOptions:
    """Main report options: optional path limits, and whether its CSV files include ``step_no``."""

    max_hops: int | None = None
    edge_filter: str | None = None
    number_steps: bool = False


DEFAULT_OPTIONS = ReportOptions()


def build_reports_a(
    mappings: DataFrame,
    connections: DataFrame,
    options: ReportOptions = DEFAULT_OPTIONS,
) -> ReportSet:
    """Return builders for the thirteen dialect A reports, given the mappings and workflow connections."""
    groups, settings, ports = (
        _select_transformation_parts(mappings, part)
        for part in ("groups", "settings", "ports")
    )
    instances = prune_struct_fields(
        groups, "instances", "name", "type", "transformation_name"
    )
    graph_input = prune_struct_fields(
        instances, "connectors", "from_transformation", "to_transformation", "to_type"
    )
    return {
        "Main": lambda: _build_main_report(
            build_order.step_graphs_a(graph_input), options
        ),
        "Source": partial(reports_a.source_report, settings, connections),
        "Target": partial(reports_a.target_report, instances, connections),
        "Expression": partial(reports_a.expression_report, ports),
        "Incoming Fields": partial(reports_a.incoming_fields, ports),
        "Filter": partial(reports_a.filter_report, settings),
        "Router": partial(reports_a.router_report, groups),
        "Aggregator": partial(reports_a.aggregator_report, ports),
        "Sorter": partial(reports_a.sorter_report, ports),
        "Joiner": partial(reports_a.joiner_report, settings),
        "Transformation Lineage": partial(lineage_a.transformation_lineage, mappings),
        "Target Field Mapping": partial(lineage_a.target_field_mapping, mappings),
        "Ports Rename Details": partial(lineage_a.ports_rename, mappings),
    }


def build_reports_b(
    compact_mappings: DataFrame, options: ReportOptions = DEFAULT_OPTIONS
) -> ReportSet:
    """Return builders for the seventeen dialect B reports, given the mappings from ``compact_scan``."""

    def select_parts(*parts: str) -> DataFrame:
        return dialect_b.with_all_transformations(
            _select_transformation_parts(compact_mappings, *parts)
        )

    settings = select_parts("settings")
    interfaces = select_parts("interfaces")
    data_objects = select_parts("table", "flat_files")
    graph_input = prune_struct_fields(
        _select_transformation_parts(compact_mappings, "kind", "interfaces"),
        "instances",
        "id",
        "name",
        "links",
    )
    return {
        "Main": lambda: _build_main_report(
            build_order.step_graphs_b(graph_input), options
        ),
        "Source": partial(reports_b.source_report, data_objects),
        "Target": partial(reports_b.target_report, data_objects),
        "Filter": partial(reports_b.filter_report, settings),
        "SQL": partial(reports_b.sql_report, settings),
        "Java": partial(reports_b.java_report, settings),
        "Lookup": partial(reports_b.lookup_report, select_parts("settings", "table")),
        "Router": partial(reports_b.router_report, interfaces),
        "Joiner": partial(reports_b.joiner_report, settings),
        "Aggregator": partial(
            reports_b.aggregator_report, select_parts("interfaces", "group_by")
        ),
        "Sorter": partial(
            reports_b.sorter_report, select_parts("interfaces", "sort_keys")
        ),
        "Expression": partial(reports_b.expression_report, interfaces),
        "New Fields": partial(reports_b.new_fields, interfaces),
        "Incoming Fields": partial(reports_b.incoming_fields, interfaces),
        "Target Field Mapping": partial(
            lineage_b.target_field_mapping, compact_mappings
        ),
        "Transformation Lineage": partial(
            lineage_b.transformation_lineage, compact_mappings
        ),
        "Ports Rename Details": partial(lineage_b.ports_rename, compact_mappings),
    }


def to_records(report: DataFrame, is_shuffled: bool) -> DataFrame:
    """Return one row per report record, with all columns except the mapping key in the string map ``cells``.

    ``row_no`` starts at 1 within each mapping. Records exploded from a mapping are contiguous and ordered, so they are
    numbered without a shuffle. Only reports shuffled by a join need a window per mapping, ordered by their values.
    """
    value_columns = [column for column in report.columns if column not in MAPPING_KEY]
    map_entries_sql = ", ".join(
        f"'{column}', string({column})" for column in value_columns
    )
    if is_shuffled:
        row_no = row_number().over(
            Window.partitionBy("export_id", "mapping_no").orderBy(*value_columns)
        )
    else:
        row_no = arrow_udf(_number_rows_within_runs, "int").asNondeterministic()(
            concat_ws(".", *MAPPING_KEY[:2])
        )
    return report.select(
        *MAPPING_KEY, row_no.alias("row_no"), expr(f"map({map_entries_sql}) AS cells")
    )


def _number_rows_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    last_key, last_row_number = None, 0
    for keys in batches:
        run_lengths = np.diff(pc.run_end_encode(keys).run_ends.to_numpy(), prepend=0)
        run_offsets = np.cumsum(run_lengths) - run_lengths
        run_offsets[0] -= last_row_number * (keys[0].as_py() == last_key)
        row_numbers = np.arange(1, len(keys) + 1) - run_offsets.repeat(run_lengths)
        last_key = keys[-1].as_py()
        last_row_number = row_numbers[-1]
        yield pa.array(row_numbers, pa.int32())


def _select_transformation_parts(mappings: DataFrame, *parts: str) -> DataFrame:
    """Keep only the name, type and ``parts`` of each transformation, since every report rescans the mappings."""
    return prune_struct_fields(mappings, "transformations", "name", "type", *parts)


def _build_main_report(graphs: DataFrame, options: ReportOptions) -> DataFrame:
    return build_order.main_report(graphs, options.max_hops, options.edge_filter)
