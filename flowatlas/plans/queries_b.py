"""Queries on dialect B exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowatlas.operators import (
    build_order,
    column_lineage,
    flatten_b,
    lineage_b,
    reports_b,
)
from flowatlas.plans.inputs import (
    STANDARD_PATH_LIMITS,
    DATA_OBJECTS_B,
    FIELDS_B,
    GROUPS_B,
    OUTLINE_B,
    PORT_CATALOG_B,
    PORTS_B,
    SETTINGS,
    read_mappings_b,
)
from flowatlas.sinks.preview import preview
from flowatlas.sources import dialect_b
from flowatlas.sources.tables import read_table


def flat_file_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat file referenced by each file-based transformation."""
    mappings = read_mappings_b(
        spark,
        data_dir,
        "transformations",
        "flat_files",
        mentioning="FlatByteDataSource",
    )
    return flatten_b.flat_file_objects(mappings)


def relational_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table and connection used by each source, target and lookup."""
    return flatten_b.relational_objects(
        read_mappings_b(spark, data_dir, "transformations", "table")
    )


def port_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all fields and columns that a port can reference."""
    return flatten_b.port_catalog(read_mappings_b(spark, data_dir, *PORT_CATALOG_B))


def port_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level and nested ports of all instances."""
    return flatten_b.port_instances(read_mappings_b(spark, data_dir, *PORTS_B))


def instance_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List instances with their outgoing links."""
    return flatten_b.instance_links(read_mappings_b(spark, data_dir, *OUTLINE_B))


def main_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ordered steps needed to rebuild each mapping."""
    return build_order.main_report(
        _load_step_graphs(spark, data_dir), **STANDARD_PATH_LIMITS
    )


def main_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty rows of the Main report, truncating long strings."""
    steps = main_report(spark, data_dir).drop(
        "mapping_name", "group_key", "object_description"
    )
    return preview(steps, order=["export_id", "mapping_no", "step_no"])


def shortest_path_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the steps on the shortest paths from each source to each target."""
    return build_order.shortest_path_members(
        _load_step_graphs(spark, data_dir), **STANDARD_PATH_LIMITS
    )


def steps_missing_from_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transformations omitted from the Main report, with the reason for each."""
    return build_order.steps_missing_from_main(
        _load_step_graphs(spark, data_dir), **STANDARD_PATH_LIMITS
    )


def source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables and flat files that each mapping reads."""
    return reports_b.source_report(read_mappings_b(spark, data_dir, *DATA_OBJECTS_B))


def target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tables and flat files that each mapping writes."""
    return reports_b.target_report(read_mappings_b(spark, data_dir, *DATA_OBJECTS_B))


def expression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and expression of each computed field."""
    mappings = read_mappings_b(
        spark, data_dir, *FIELDS_B, "Expression", mentioning="ExpressionField"
    )
    return reports_b.expression_report(mappings)


def incoming_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input fields of each expression transformation."""
    mappings = read_mappings_b(
        spark, data_dir, *FIELDS_B, "Expression", mentioning="ExpressionField"
    )
    return reports_b.incoming_fields(mappings)


def new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output fields of Java and SQL transformations."""
    mappings = read_mappings_b(
        spark, data_dir, *FIELDS_B, "Java", "Sql", mentioning="JavaField SqlField"
    )
    return reports_b.new_fields(mappings)


def filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the condition of each filter."""
    mappings = read_mappings_b(spark, data_dir, *SETTINGS, mentioning="FilterTx")
    return reports_b.filter_report(mappings)


def router_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the condition of each output group."""
    mappings = read_mappings_b(spark, data_dir, *GROUPS_B, mentioning="dataCondition")
    return reports_b.router_report(mappings)


def aggregator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aggregator fields, flagging the group-by columns."""
    mappings = read_mappings_b(
        spark,
        data_dir,
        *FIELDS_B,
        "Aggregator",
        "group_by",
        mentioning="AggregatorField",
    )
    return reports_b.aggregator_report(mappings)


def sorter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sort keys of each sorter."""
    mappings = read_mappings_b(
        spark, data_dir, *FIELDS_B, "Sorter", "sort_keys", mentioning="SorterField"
    )
    return reports_b.sorter_report(mappings)


def joiner_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each joiner's join type and both sides of its join condition."""
    mappings = read_mappings_b(spark, data_dir, *SETTINGS, mentioning="JoinerTx")
    return reports_b.joiner_report(mappings)


def lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table, connection, overrides and cache settings of each lookup."""
    mappings = read_mappings_b(
        spark, data_dir, *SETTINGS, "table", mentioning="LookupTx"
    )
    return reports_b.lookup_report(mappings)


def sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the query and settings of each SQL transformation."""
    mappings = read_mappings_b(spark, data_dir, *SETTINGS, mentioning="SqlTx")
    return reports_b.sql_report(mappings)


def java_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the code and settings of each Java transformation."""
    mappings = read_mappings_b(spark, data_dir, *SETTINGS, mentioning="JavaTx")
    return reports_b.java_report(mappings)


def instance_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineage between transformations from outline links."""
    return lineage_b.build_instance_lineage(
        read_mappings_b(spark, data_dir, "transformations", *OUTLINE_B)
    )


def port_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each port with its upstream port and downstream ports."""
    return lineage_b.build_port_lineage(_read_mappings_with_port_links(spark, data_dir))


def transformation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lineage at the transformation and group level from port links."""
    return lineage_b.transformation_lineage(
        _read_mappings_with_port_links(spark, data_dir)
    )


def target_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map upstream fields to the target columns they populate."""
    return lineage_b.target_field_mapping(
        _read_mappings_with_port_links(spark, data_dir)
    )


def ports_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that are renamed between two transformations."""
    return lineage_b.ports_rename(_read_mappings_with_port_links(spark, data_dir))


def lineage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between outline links and port links."""
    mappings = read_mappings_b(spark, data_dir, *PORT_CATALOG_B, *PORTS_B, *OUTLINE_B)
    return lineage_b.find_lineage_gaps(mappings)


def source_to_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target column to its source columns."""
    return column_lineage.column_lineage(
        column_lineage.port_graphs_b(_read_mappings_with_port_links(spark, data_dir))
    )


def _load_step_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_order.step_graphs_b(
        read_mappings_b(spark, data_dir, *GROUPS_B, *OUTLINE_B)
    )


def _read_mappings_with_port_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_mappings_b(spark, data_dir, *PORT_CATALOG_B, *PORTS_B)
