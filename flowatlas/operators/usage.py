"""Usage statistics for connections, reusable objects, functions and mapping patterns across all exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, inline

from flowatlas.functions.arrays import compound_key, distinct_names, sort_and_join
from flowatlas.functions.text import (
    join_with_arrow,
    extract_function_names,
    form_decode,
)
from flowatlas.nested import with_columns_once
from flowatlas.operators import lineage_b, reports_a, reports_b
from flowatlas.operators.lineage_a import DATAFLOW_CONNECTORS, connector_edges_sql
from flowatlas.operators.versions import (
    FILE_KEY,
    VERSION_ORDER_COLUMNS,
    current_mappings,
    filter_latest_exports,
)


def count_connection_usage(
    scanned_a: DataFrame, scanned_b: DataFrame, connections: DataFrame
) -> DataFrame:
    """Count each named connection's rows in the Source, Target and Lookup reports of the current mappings.

    Counts are pre-aggregated per mapping to avoid skew when nearly all mappings share a connection.
    """
    objects_a_sql = f"map('source', {reports_a.SOURCES}.object_name, 'target', {reports_a.TARGETS}.object_name)"
    connections_b_sql = f"""map(
        'source', {reports_b.SOURCES}.connection_name, 'target', {reports_b.TARGETS}.connection_name,
        'lookup', filter(transformations, t -> t.type = '{reports_b.LOOKUP_TYPE}').table.connection_name)"""

    def explode_roles(mappings: DataFrame, output_column: str) -> DataFrame:
        names_by_role = mappings.selectExpr("*", "explode(by_role) AS (role, names)")
        return names_by_role.selectExpr("*", f"explode(names) AS {output_column}")

    objects_a = explode_roles(
        current_mappings(scanned_a, "workflow_id", f"{objects_a_sql} AS by_role"),
        "object_name",
    )
    usage_a = reports_a.with_connections(objects_a, connections)
    usage_b = explode_roles(
        current_mappings(scanned_b, f"{connections_b_sql} AS by_role"),
        "connection_name",
    )

    group_keys = ("connection_name", "repository", "dialect", "export_id", "mapping_no")
    roles = ("source", "target", "lookup")
    usage_per_mapping = (
        usage_a.select(*group_keys, "role")
        .unionByName(usage_b.select(*group_keys, "role"))
        .filter("connection_name != ''")
        .groupBy(*group_keys)
        .agg(*(expr(f"count_if(role = '{role}') AS {role}_uses") for role in roles))
    )
    return usage_per_mapping.groupBy("connection_name").agg(
        *(F.sum(f"{role}_uses").alias(f"{role}_uses") for role in roles),
        count("*").alias("mappings"),
        count_distinct("repository").alias("repositories"),
    )


def count_reusable_usage(folders_a: DataFrame) -> DataFrame:
    """Count the current exports that define each reusable transformation, and any instances and mappings that use it."""
    usage_sql = """
        transform(array_distinct(folder.transformations.name), name -> struct(
            name AS transformation_name,
            transform(reused_names, names -> size(filter(names, used -> used = name))) AS uses))"""
    reused_names_sql = (
        "filter(m.instances, i -> i.reusable = 'YES').transformation_name"
    )
    folders = with_columns_once(
        folders_a, reused_names=f"transform(folder.mappings, m -> {reused_names_sql})"
    )
    projected = folders.selectExpr(
        *FILE_KEY,
        *VERSION_ORDER_COLUMNS,
        "repository",
        "folder.name AS folder_name",
        f"{usage_sql} AS definitions",
    )
    return (
        filter_latest_exports(projected)
        .select("*", inline("definitions"))
        .groupBy("repository", "folder_name", "transformation_name")
        .agg(
            count_distinct("export_id").alias("exports"),
            expr("sum(aggregate(uses, 0, (total, n) -> total + n)) AS instances"),
            expr("sum(size(array_remove(uses, 0))) AS mappings"),
        )
    )


def count_expression_function_usage(
    mappings_a: DataFrame, mappings_b: DataFrame
) -> DataFrame:
    """Count calls, and the expressions and mappings that contain them, per dialect and upper-cased function name."""
    expressions_a = reports_a.expression_report(mappings_a).selectExpr(
        "'A' AS dialect", "export_id", "mapping_no", "expression_text AS formula"
    )
    expressions_b = reports_b.expression_report(mappings_b).selectExpr(
        "'B' AS dialect",
        "export_id",
        "mapping_no",
        f"{form_decode('expression_text')} AS formula",
    )
    function_names_sql = f"sort_array(transform({extract_function_names('formula')}, name -> upper(name)))"
    calls = with_columns_once(
        expressions_a.unionByName(expressions_b), names=function_names_sql
    ).selectExpr("*", "posexplode(names) AS (place, function_name)")
    return calls.groupBy("dialect", "function_name").agg(
        count("*").alias("calls"),
        expr(
            "count_if(get(names, place - 1) IS DISTINCT FROM function_name) AS expressions"
        ),
        count_distinct("export_id", "mapping_no").alias("mappings"),
    )


def group_mappings_by_pattern(scanned_a: DataFrame) -> DataFrame:
    """Group the current mappings by ``pattern``: the distinct links between step types, ignoring step names."""
    links_sql = f"transform({DATAFLOW_CONNECTORS}, c -> {join_with_arrow('c.from_type', 'c.to_type')})"
    patterns = current_mappings(
        scanned_a, f"{sort_and_join(distinct_names(links_sql))} AS pattern"
    )
    return patterns.groupBy("pattern").agg(
        count("*").alias("mappings"), count_distinct("repository").alias("repositories")
    )


def check_dialect_parity(scanned_a: DataFrame, scanned_b: DataFrame) -> DataFrame:
    """Report which dialects contain each current mapping, by repository and name, and whether their links match.

    Dialect B has no step for source definitions, so their outgoing links are excluded from the comparison.
    """

    def extract_links(scanned: DataFrame, edges_sql: str) -> DataFrame:
        link_keys_sql = distinct_names(
            f"transform({edges_sql}, e -> {compound_key('e.src', 'e.dst')})"
        )
        return current_mappings(scanned, f"{link_keys_sql} AS links")

    connectors_sql = f"filter({DATAFLOW_CONNECTORS}, c -> c.from_type IS DISTINCT FROM 'Source Definition')"
    links_a = extract_links(scanned_a, connector_edges_sql(connectors_sql))
    links_b = extract_links(scanned_b, lineage_b.TRANSFORMATION_EDGES)
    link_presence = (
        links_a.unionByName(links_b)
        .dropna(subset=["repository", "mapping_name"])
        .selectExpr(
            "repository", "mapping_name", "dialect", "explode_outer(links) AS link"
        )
        .groupBy("repository", "mapping_name", "link")
        .agg(
            expr("bool_or(dialect = 'A') AS in_a"),
            expr("bool_or(dialect = 'B') AS in_b"),
        )
    )
    return link_presence.groupBy("repository", "mapping_name").agg(
        expr("""CASE WHEN NOT bool_or(in_b) THEN 'only_a'
                       WHEN NOT bool_or(in_a) THEN 'only_b'
                       WHEN bool_and(link IS NULL OR in_a = in_b) THEN 'same'
                       ELSE 'different' END AS status"""),
        expr("count(link) FILTER (WHERE in_a AND in_b) AS shared_links"),
        expr("count(link) FILTER (WHERE NOT in_b) AS links_only_a"),
        expr("count(link) FILTER (WHERE NOT in_a) AS links_only_b"),
    )
