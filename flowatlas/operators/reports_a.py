"""Reports for each transformation type in dialect A.

Each report takes the output of :func:`flowatlas.sources.dialect_a.mappings`. Text is passed through unchanged,
and duplicate elements produce duplicate rows unless the report documents otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import for_each
from flowatlas.functions.text import text_after, text_before
from flowatlas.nested import MAPPING_KEY, explode_distinct, explode_grouped
from flowatlas.operators import flatten_a

# SQL for the mapping objects whose connection is defined in the workflow: source qualifiers
# (one entry per filter setting) and target instances.
SOURCES = """
    flatten(transform(filter(transformations, t -> t.type = 'Source Qualifier'),
        t -> transform(filter(t.settings, s -> s.name = 'Source Filter'),
                       s -> struct(t.name AS object_name, s.value AS query_filter))))"""
TARGETS = """
    transform(filter(instances, i -> i.type = 'TARGET'),
              i -> struct(i.name AS object_name, i.transformation_name AS target_object))"""


def with_connections(objects: DataFrame, connections: DataFrame) -> DataFrame:
    """Left join ``connections`` on ``workflow_id`` and ``object_name``: one row per match, or nulls if unmatched.

    Both sides grow with the dataset, so neither has a broadcast hint. When many exports share a workflow
    and an object name, adaptive query execution splits the skewed partitions.
    """
    return objects.join(connections, ["workflow_id", "object_name"], "left")


def source_report(mappings: DataFrame, connections: DataFrame) -> DataFrame:
    """Return source qualifiers that have a filter setting, joined with their workflow connections."""
    sources = mappings.selectExpr(*MAPPING_KEY, "workflow_id", f"inline({SOURCES})")
    return with_connections(sources, connections).selectExpr(
        *MAPPING_KEY,
        "object_name AS source_name",
        "connection_name",
        "connection_subtype AS source_type",
        "object_name AS source_object",
        "'' AS sql_query",
        "query_filter",
    )


def extract_targets(mappings: DataFrame) -> DataFrame:
    """Return one row per target instance, before the join with workflow connections."""
    return mappings.selectExpr(*MAPPING_KEY, "workflow_id", f"inline({TARGETS})")


def join_target_connections(targets: DataFrame, connections: DataFrame) -> DataFrame:
    """Build the Target report by joining rows from :func:`extract_targets` with their connections."""
    return with_connections(targets, connections).selectExpr(
        *MAPPING_KEY,
        "object_name AS target_name",
        "connection_name",
        "connection_subtype AS source_type",
        "target_object",
        "'' AS create_at_runtime",
    )


def target_report(mappings: DataFrame, connections: DataFrame) -> DataFrame:
    """Return target instances and their tables, joined with their workflow connections."""
    return join_target_connections(extract_targets(mappings), connections)


def expression_report(mappings: DataFrame) -> DataFrame:
    """Return the computed output ports of Expression transformations, with their data type and expression."""
    return (
        flatten_a.ports(mappings)
        .filter("transformation_type = 'Expression' AND port_type = 'OUTPUT'")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS expression_name",
            "'Output Field' AS field_type",
            "port_name AS field_name",
            "data_type",
            "field_precision",
            "field_scale",
            "expression_text",
        )
    )


def incoming_fields(mappings: DataFrame) -> DataFrame:
    """Return the sorted list of pass-through ports for each Expression transformation."""
    entry_sql = "struct(struct(t.name AS transformation_name) AS key, p.name AS value)"
    return explode_grouped(
        mappings,
        _map_ports_sql("Expression", entry_sql, where="p.port_type = 'INPUT/OUTPUT'"),
        "'Include' AS rule_operator",
        "'Named Fields' AS selection_criteria",
        "array_join(values, ',') AS detail_output",
    )


def filter_report(mappings: DataFrame) -> DataFrame:
    """Return the condition of each filter that defines one."""
    return (
        flatten_a.attributes(mappings)
        .filter(
            "transformation_type = 'Filter' AND attribute_name = 'Filter Condition'"
        )
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS filter_name",
            "'Advanced' AS filter_type",
            "attribute_value AS filter_condition",
        )
    )


def router_report(mappings: DataFrame) -> DataFrame:
    """Return the groups that have a condition, which excludes input and default groups."""
    return (
        flatten_a.groups(mappings)
        .filter("group_condition IS NOT NULL")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS router_name",
            "group_name",
            "group_condition",
        )
    )


def aggregator_report(mappings: DataFrame) -> DataFrame:
    """Return the distinct aggregator ports, with group-by columns flagged."""
    port_sql = """struct(t.name AS aggregator_name, p.name AS port_name, p.precision AS field_precision,
                     if(p.expression_type = 'GROUPBY', 'True', 'False') AS is_aggregate_column)"""
    return explode_distinct(mappings, _map_ports_sql("Aggregator", port_sql))


def sorter_report(mappings: DataFrame) -> DataFrame:
    """Return the distinct sorter ports, including non-key ports, with their sort direction."""
    port_sql = "struct(t.name AS sorter_name, p.name AS sort_field, p.sort_direction AS sort_order)"
    return explode_distinct(mappings, _map_ports_sql("Sorter", port_sql))


def joiner_report(mappings: DataFrame) -> DataFrame:
    """Return each joiner's condition, split on the first ``=``, and its join type if set."""
    return (
        flatten_a.transformations(mappings)
        .filter("transformation_type = 'Joiner'")
        .selectExpr(
            "*",
            "explode(filter(settings, s -> s.name = 'Join Condition').value) AS condition",
        )
        .selectExpr(
            "*",
            "explode_outer(filter(settings, s -> s.name = 'Join Type').value) AS join_type",
        )
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS joiner_name",
            "join_type",
            f"{text_before('condition', '=')} AS condition_master",
            f"{text_after('condition', '=')} AS condition_detail",
        )
    )


def _map_ports_sql(
    transformation_type: str, element_sql: str, where: str = "true"
) -> str:
    """Build SQL that evaluates ``element_sql`` for each port ``p`` of each transformation ``t`` of the given type."""
    return for_each(
        element_sql,
        where,
        t=f"filter(transformations, t -> t.type = '{transformation_type}')",
        p="t.ports",
    )
