"""Queries on dialect A exports and their workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowatlas.operators import (
    build_order,
    column_lineage,
    flatten_a,
    inventory,
    learning,
    lineage_a,
    quality,
    reports_a,
    sessions,
    usage,
    versions,
)
from flowatlas.plans.inputs import (
    STANDARD_PATH_LIMITS,
    PORTS_A,
    SETTINGS,
    STEP_GRAPH_A,
    read_connections,
    read_mappings_a,
    scan_a,
)
from flowatlas.sources import dialect_a, workflows
from flowatlas.sources.tables import read_table


def workflow_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the connection for each source and target instance from the workflow files."""
    return read_connections(spark, data_dir)


def source_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source definitions in each folder."""
    exports = read_table(spark, data_dir, "exports_a")
    return flatten_a.source_definitions(
        dialect_a.folders(exports, ["source_definitions"])
    )


def mapping_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instances in each mapping."""
    return flatten_a.instances(read_mappings_a(spark, data_dir, "instances"))


def port_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ports in each mapping, labelling joiner ports with their join side."""
    return flatten_a.ports(read_mappings_a(spark, data_dir, *PORTS_A))


def attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all transformation settings into one long-format table."""
    return flatten_a.attributes(read_mappings_a(spark, data_dir, *SETTINGS))


def export_wide_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross product of transformations and mappings within each export file."""
    exports = read_table(spark, data_dir, "exports_a")
    return flatten_a.export_wide_transformations(
        dialect_a.parse(exports, ["transformations"])
    )


def main_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ordered steps needed to rebuild each mapping."""
    return build_order.main_report(
        _load_step_graphs(spark, data_dir), **STANDARD_PATH_LIMITS
    )


def shortest_path_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the steps on the shortest paths from each source or sequence to each target."""
    return build_order.shortest_path_members(
        _load_step_graphs(spark, data_dir), **STANDARD_PATH_LIMITS
    )


def steps_missing_from_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transformations omitted from the Main report, with the reason for each."""
    return build_order.steps_missing_from_main(
        _load_step_graphs(spark, data_dir), **STANDARD_PATH_LIMITS
    )


def source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the filter and connection of each source qualifier."""
    return reports_a.source_report(
        read_mappings_a(spark, data_dir, *SETTINGS), read_connections(spark, data_dir)
    )


def target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table and connection of each target."""
    return reports_a.target_report(
        read_mappings_a(spark, data_dir, "instances"), read_connections(spark, data_dir)
    )


def expression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and expression of each computed output field."""
    mappings = read_mappings_a(spark, data_dir, *PORTS_A, mentioning="Expression")
    return reports_a.expression_report(mappings)


def incoming_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pass-through fields of each expression transformation."""
    mappings = read_mappings_a(spark, data_dir, *PORTS_A, mentioning="Expression")
    return reports_a.incoming_fields(mappings)


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the condition of each filter."""
    mappings = read_mappings_a(spark, data_dir, *SETTINGS, mentioning="Condition")
    return reports_a.filter_report(mappings)


def router_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the condition of each output group."""
    mappings = read_mappings_a(
        spark, data_dir, "transformations", "groups", mentioning="GROUP"
    )
    return reports_a.router_report(mappings)


def aggregator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aggregator ports, flagging the group-by columns."""
    mappings = read_mappings_a(spark, data_dir, *PORTS_A, mentioning="Aggregator")
    return reports_a.aggregator_report(mappings)


def sorter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sorter ports and their sort direction."""
    mappings = read_mappings_a(spark, data_dir, *PORTS_A, mentioning="Sorter")
    return reports_a.sorter_report(mappings)


def joiner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each joiner's join type and both sides of its join condition."""
    mappings = read_mappings_a(spark, data_dir, *SETTINGS, mentioning="Joiner")
    return reports_a.joiner_report(mappings)


def port_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every connector with its port groups."""
    return lineage_a.port_lineage(_read_mappings_with_port_links(spark, data_dir))


def transformation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineage at the transformation and group level."""
    return lineage_a.transformation_lineage(
        _read_mappings_with_port_links(spark, data_dir)
    )


def target_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map upstream fields to the target columns they populate."""
    return lineage_a.target_field_mapping(
        _read_mappings_with_port_links(spark, data_dir)
    )


def ports_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that are renamed between two transformations."""
    return lineage_a.ports_rename(_read_mappings_with_port_links(spark, data_dir))


def source_to_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target column to its source columns."""
    return column_lineage.column_lineage(
        column_lineage.port_graphs_a(_read_mappings_with_port_links(spark, data_dir))
    )


def unlinked_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ports that are missing an incoming or outgoing link."""
    return quality.find_unlinked_ports(_read_mappings_with_port_links(spark, data_dir))


def link_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that implicitly cast or may truncate a value."""
    return quality.find_link_type_mismatches(
        _read_mappings_with_port_links(spark, data_dir)
    )


def unmapped_target_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target columns with no mapped input field."""
    mappings = read_mappings_a(
        spark, data_dir, "instances", "connectors", "target_definitions", "columns"
    )
    return quality.find_unmapped_target_fields(mappings)


def session_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each current mapping has a session that assigns one connection to each source and target."""
    workflow_sessions = workflows.parse_sessions(
        read_table(spark, data_dir, "workflow_exports")
    )
    return sessions.check_sessions(
        scan_a(spark, data_dir, "instances"), workflow_sessions
    )


def reusable_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for each reusable transformation."""
    return usage.count_reusable_usage(
        dialect_a.folders(read_table(spark, data_dir, "exports_a"), ["transformations"])
    )


def mapping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current mappings by structural pattern."""
    return usage.group_mappings_by_pattern(scan_a(spark, data_dir, "connectors"))


def mapping_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transformations added, removed or changed in each new export of a file."""
    return versions.diff_versions(
        scan_a(spark, data_dir, *PORTS_A, "groups", "settings")
    )


def distinct_name_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct field names and expressions per repository."""
    return inventory.estimate_distinct_names(read_mappings_a(spark, data_dir, *PORTS_A))


def mapping_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current mappings by their mix of transformation types."""
    return learning.mapping_clusters(scan_a(spark, data_dir, "transformations"))


def port_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict data types from port names, holding out every fifth export and training on the rest."""
    ports = learning.extract_typed_port_names(scan_a(spark, data_dir, *PORTS_A))
    return learning.predict_held_out_types(ports, held_out=col("export_id") % 5 == 0)


def _load_step_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order.step_graphs_a(read_mappings_a(spark, data_dir, *STEP_GRAPH_A))


def _read_mappings_with_port_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mappings_a(spark, data_dir, *PORTS_A, "connectors")
