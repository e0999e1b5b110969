"""Queries across the exports of both dialects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowatlas.operators import (
    build_order,
    column_lineage,
    dependencies,
    dictionary,
    inventory,
    profiling,
    quality,
    sql_text,
    usage,
)
from flowatlas.plans.inputs import (
    DATA_OBJECTS_B,
    FIELDS_B,
    GROUPS_B,
    OUTLINE_B,
    PORT_CATALOG_B,
    PORTS_A,
    PORTS_B,
    SETTINGS,
    STEP_GRAPH_A,
    read_connections,
    read_mappings_a,
    read_mappings_b,
    scan_a,
    scan_b,
)
from flowatlas.sources import dialect_a, dialect_b, workflows
from flowatlas.sources.documents import DocumentKind
from flowatlas.sources.elements import find_elements
from flowatlas.sources.tables import read_table

# Each table's XML root element and the union of the layouts that queries read from it.
_DOCUMENT_KINDS = {
    name: DocumentKind(main.root, main.layout | other.layout)
    for name, main, other in (
        ("exports_a", dialect_a.EXPORT, dialect_a.DEFINITIONS),
        ("exports_b", dialect_b.EXPORT, dialect_b.DEFINITIONS),
        ("workflow_exports", workflows.WORKFLOW, workflows.SESSIONS),
    )
}
# Each table's ID column and the XML elements used to build reports.
_REPORTED_ELEMENTS = {
    "exports_a": ("export_id", ("TRANSFORMATION", "INSTANCE", "CONNECTOR")),
    "exports_b": ("export_id", ("AbstractTransformation", "Instance")),
    "workflow_exports": ("workflow_id", ("SESSIONEXTENSION",)),
}


def transformation_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all transformations with their short type and group names."""
    return inventory.build_transformation_inventory(
        read_mappings_a(spark, data_dir, "transformations", "groups"),
        read_mappings_b(spark, data_dir, *GROUPS_B),
    )


def feature_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the transformation types used by each mapping."""
    return inventory.compute_feature_flags(
        read_mappings_a(spark, data_dir, "transformations"),
        read_mappings_b(spark, data_dir, "transformations"),
    )


def largest_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest current mappings in each repository."""
    return inventory.find_largest_mappings(
        scan_a(spark, data_dir, "instances", "connectors"),
        scan_b(spark, data_dir, *PORTS_B),
    )


def mapping_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the port count per mapping."""
    return inventory.estimate_mapping_size_quantiles(
        read_mappings_a(spark, data_dir, *PORTS_A),
        read_mappings_b(spark, data_dir, *PORT_CATALOG_B),
    )


def connection_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for each database connection."""
    return usage.count_connection_usage(
        scan_a(spark, data_dir, *SETTINGS),
        scan_b(spark, data_dir, *DATA_OBJECTS_B),
        read_connections(spark, data_dir),
    )


def expression_function_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts for the functions called in expressions."""
    return usage.count_expression_function_usage(
        read_mappings_a(spark, data_dir, *PORTS_A),
        read_mappings_b(spark, data_dir, *FIELDS_B, "Expression"),
    )


def dialect_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which mappings have been migrated from dialect A to B and whether their links match."""
    return usage.check_dialect_parity(
        scan_a(spark, data_dir, "connectors"),
        scan_b(spark, data_dir, "transformations", *OUTLINE_B),
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved name and ID references in each mapping."""
    broken_a = quality.find_broken_links_a(
        read_mappings_a(spark, data_dir, *PORTS_A, "connectors")
    )
    broken_b = quality.find_broken_links_b(
        read_mappings_b(spark, data_dir, "transformations", *OUTLINE_B, *PORTS_B)
    )
    return broken_a.unionByName(broken_b)


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topological level of each instance and detect cycles."""
    return dependencies.dependency_levels(_load_instance_graphs(spark, data_dir))


def full_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all instances of each mapping in a valid build order."""
    return dependencies.full_build_order(_load_instance_graphs(spark, data_dir))


def step_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge list of the step graph used for each mapping's Main report."""
    graphs_a = build_order.step_graphs_a(
        read_mappings_a(spark, data_dir, *STEP_GRAPH_A)
    )
    graphs_b = build_order.step_graphs_b(
        read_mappings_b(spark, data_dir, *GROUPS_B, *OUTLINE_B)
    )
    return build_order.step_edges(graphs_a).unionByName(
        build_order.step_edges(graphs_b)
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build source-to-target lineage for tables and files."""
    return dependencies.table_lineage(
        scan_a(spark, data_dir, "instances", "connectors"),
        scan_b(spark, data_dir, *DATA_OBJECTS_B, *OUTLINE_B),
    )


def table_column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build column-level lineage between tables."""
    return column_lineage.table_column_lineage(
        scan_a(spark, data_dir, *PORTS_A, "connectors"),
        scan_b(spark, data_dir, *PORT_CATALOG_B, *PORTS_B),
    )


def column_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target column through all upstream mappings to its original sources."""
    return column_lineage.column_origins(table_column_lineage(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of all defined tables and files, flagging conflicting definitions."""
    files_a = dialect_a.definitions(read_table(spark, data_dir, "exports_a"))
    files_b = dialect_b.definitions(read_table(spark, data_dir, "exports_b"))
    return dictionary.build_data_dictionary(
        files_a.unionByName(files_b, allowMissingColumns=True)
    )


def mapping_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current mappings into execution waves so that each runs after its upstream dependencies."""
    return dependencies.mapping_run_order(
        scan_a(spark, data_dir, *SETTINGS),
        scan_b(spark, data_dir, *SETTINGS, *DATA_OBJECTS_B),
    )


def elements_at_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transformations, instances, connectors and session extensions at any depth, with their owners."""
    element_dfs = (
        find_elements(
            read_table(spark, data_dir, name),
            id_column,
            _DOCUMENT_KINDS[name].root,
            elements,
        ).selectExpr(f"'{name}' AS table_name", "*")
        for name, (id_column, elements) in _REPORTED_ELEMENTS.items()
    )
    return reduce(DataFrame.union, element_dfs)


def table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downstream impact of a change to each table."""
    return dependencies.table_impact(table_lineage(spark, data_dir))


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables by connected component of the lineage graph."""
    return dependencies.migration_groups(table_lineage(spark, data_dir))


def sql_text_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables and columns read by SQL overrides, source filters and SQL transformations."""
    sql_texts_a = sql_text.with_sql_texts_a(read_mappings_a(spark, data_dir, *SETTINGS))
    sql_texts_b = sql_text.with_sql_texts_b(
        read_mappings_b(spark, data_dir, *SETTINGS, "table")
    )
    return sql_text.build_sql_text_lineage(sql_texts_a).unionByName(
        sql_text.build_sql_text_lineage(sql_texts_b)
    )


def schema_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the XML element and attribute paths present in each table's files."""
    return profiling.schema_paths(_read_all_files(spark, data_dir))


def unread_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find XML element and attribute paths not covered by any declared layout."""
    return profiling.unread_paths(schema_paths(spark, data_dir), _DOCUMENT_KINDS)


def inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the typed, nested schema of each table's files."""
    return profiling.infer_schema(_read_all_files(spark, data_dir))


def _load_instance_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    graphs_a = dependencies.instance_graphs_a(
        read_mappings_a(spark, data_dir, "instances", "connectors")
    )
    graphs_b = dependencies.instance_graphs_b(
        read_mappings_b(spark, data_dir, *OUTLINE_B)
    )
    return graphs_a.select(*dependencies.GRAPH_COLUMNS).union(
        graphs_b.select(*dependencies.GRAPH_COLUMNS)
    )


def _read_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    file_dfs = (
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}'", f"'{kind.root}'", "xml"
        )
        for name, kind in _DOCUMENT_KINDS.items()
    )
    return reduce(DataFrame.union, file_dfs).toDF("table_name", "expected_root", "xml")
