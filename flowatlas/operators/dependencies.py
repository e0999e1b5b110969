"""Analyze dependencies over the full, unfiltered dataflow between the instances of a mapping.

Both dialects are first normalized to one row per mapping, with its instance names as ``nodes``
and the distinct ``edges`` between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from flowatlas.functions.arrays import (
    compound_key,
    distinct_names,
    flat_map,
    index_by,
    key_part,
    lookup,
    lookup_all,
)
from flowatlas.functions.graphs import (
    induced_edges,
    longest_distances,
    find_cycle_nodes,
    predecessors,
    bfs_layers,
    successors,
)
from flowatlas.nested import DIALECT_KEY, with_columns_once
from flowatlas.operators import lineage_a, lineage_b, sql_text
from flowatlas.operators.large_graphs import (
    connected_components,
    reach_summary,
    with_shuffle_join_hint,
    compute_topological_levels,
)
from flowatlas.operators.versions import current_mappings
from flowatlas.storage import materialize, staged

# Graph columns common to both dialects.
GRAPH_COLUMNS = (*DIALECT_KEY, "nodes", "edges")

# SQL templates for a mapping's source or target tables, each with the name of the step that uses it.
# TABLES_A and TABLES_B hold the (source tables, target tables) expressions for each dialect.
_ROLE_TABLES_A = """
    transform(filter(instances, i -> i.type = '{role}' AND i.transformation_name IS NOT NULL),
              i -> struct(i.name AS step, upper(i.transformation_name) AS table_name))"""
_ROLE_TABLES_B = """
    flatten(transform(filter(transformations, t -> t.kind = '{role}'), t -> transform(
        array_compact(concat(array(t.table.name), t.flat_files.name)),
        name -> struct(t.name AS step, upper(name) AS table_name))))"""
TABLES_A = _ROLE_TABLES_A.format(role="SOURCE"), _ROLE_TABLES_A.format(role="TARGET")
TABLES_B = _ROLE_TABLES_B.format(role="source"), _ROLE_TABLES_B.format(role="target")

_LOOKUP_TABLES_A = (
    "filter(flatten(transformations.settings), s -> s.name = 'Lookup table name').value"
)
_LOOKUP_TABLES_B = _ROLE_TABLES_B.format(role="lookup") + ".table_name"


def instance_graphs_a(mappings: DataFrame) -> DataFrame:
    """Build dialect A instance graphs from all connectors."""
    return _with_graph(mappings, lineage_a.connector_edges_sql("connectors"))


def instance_graphs_b(mappings: DataFrame) -> DataFrame:
    """Build dialect B instance graphs from all outline links."""
    return _with_graph(mappings, lineage_b.OUTLINE_EDGES)


def dependency_levels(graphs: DataFrame) -> DataFrame:
    """Compute each instance's level as its longest incoming path length, so levels increase along every edge.

    Instances on or downstream of a cycle have no topological order and get a null ``dependency_level``.
    """
    with_levels = _with_levels(graphs)
    cycle_nodes = find_cycle_nodes(
        "array_except(nodes, map_keys(levels))", "next_steps", "previous_steps"
    )
    instances = """transform(nodes, name -> struct(
        name AS instance_name, levels[name] AS dependency_level, array_contains(cyclic, name) AS on_cycle))"""
    return with_columns_once(with_levels, cyclic=cycle_nodes).selectExpr(
        *DIALECT_KEY, f"inline({instances})"
    )


def full_build_order(graphs: DataFrame) -> DataFrame:
    """Number all instances of a mapping in topological order, starting at 1.

    Unlike the Main report, this includes every step. Ties are broken by name, and null levels sort last.
    """
    sorted_steps = """sort_array(transform(nodes, name -> struct(
        levels[name] IS NULL AS unordered, levels[name] AS dependency_level, name AS instance_name)))"""
    return (
        _with_levels(graphs)
        .selectExpr(*DIALECT_KEY, f"posexplode({sorted_steps}) AS (place, step)")
        .selectExpr(
            *DIALECT_KEY,
            "place + 1 AS step_no",
            "step.instance_name",
            "step.dependency_level",
        )
    )


def table_lineage(scanned_a: DataFrame, scanned_b: DataFrame) -> DataFrame:
    """Return the lineage edges between tables or files, with the number of current ``mappings`` containing each.

    Takes the output of each dialect's ``scan``. Table names are upper-cased, and the same name is
    treated as the same table across repositories and dialects.
    """
    flows_a = _with_table_flows(instance_graphs_a(scanned_a), *TABLES_A)
    flows_b = _with_table_flows(instance_graphs_b(scanned_b), *TABLES_B)
    return count_flows(flows_a.unionByName(flows_b), "source_table", "target_table")


def count_flows(mappings: DataFrame, *names: str) -> DataFrame:
    """Count the ``mappings`` per compound key in ``flows`` and split the key into the columns given by ``names``."""
    counts = (
        mappings.selectExpr("explode(flows) AS flow")
        .groupBy("flow")
        .agg(count("*").alias("mappings"))
    )
    return counts.selectExpr(
        *(f"{key_part('flow', n)} AS {name}" for n, name in enumerate(names, 1)),
        "mappings",
    )


def table_impact(lineage: DataFrame) -> DataFrame:
    """Summarize the direct and transitive downstream impact of changing each table in :func:`table_lineage`."""
    return reach_summary(_table_edges(lineage)).selectExpr(
        "node AS table_name",
        "direct AS direct_tables",
        "downstream AS downstream_tables",
        "max_hops",
        "on_cycle",
    )


def migration_groups(lineage: DataFrame) -> DataFrame:
    """Group the tables in :func:`table_lineage` into connected components that can be migrated independently."""
    return connected_components(_table_edges(lineage)).selectExpr(
        "node AS table_name", "component AS group_name", "size AS group_size"
    )


def mapping_run_order(scanned_a: DataFrame, scanned_b: DataFrame) -> DataFrame:
    """Assign each current mapping a 1-based ``wave`` so that it runs after all mappings that write its input tables.

    Inputs include sources, lookups and tables referenced in SQL. Mappings that depend on each other, directly or
    transitively, form a group of ``group_size`` and share a wave. Tables are graph nodes too, which avoids a
    Cartesian product of each table's writers and readers.
    """
    usage_a = _with_table_usage(
        sql_text.with_sql_texts_a(scanned_a), *TABLES_A, _LOOKUP_TABLES_A
    )
    usage_b = _with_table_usage(
        sql_text.with_sql_texts_b(scanned_b), *TABLES_B, _LOOKUP_TABLES_B
    )
    node_key = compound_key("dialect", "string(export_id)", "string(mapping_no)")
    mappings = materialize(
        usage_a.unionByName(usage_b).selectExpr(
            *DIALECT_KEY, "reads", "writes", f"{node_key} AS node"
        )
    )
    read_edges = mappings.selectExpr("explode(reads)", "node")
    write_edges = mappings.selectExpr("node", "explode(writes)")
    with staged(read_edges.union(write_edges).toDF("src", "dst")) as edges:
        return mappings.join(
            with_shuffle_join_hint(compute_topological_levels(edges, mappings)), "node"
        ).select(*DIALECT_KEY, "wave", "group_size")


def _with_table_usage(
    mappings_with_sql: DataFrame, sources: str, targets: str, lookups: str
) -> DataFrame:
    """Return the current mappings with the distinct tables that each ``reads`` and ``writes``."""
    input_tables = f"concat({sources}.table_name, transform({lookups}, name -> upper(name)), findings.table_name)"
    return current_mappings(
        mappings_with_sql.withColumn("findings", sql_text.extract_sql_references()),
        f"{distinct_names(input_tables)} AS reads",
        f"{distinct_names(f'{targets}.table_name')} AS writes",
    )


def _table_edges(lineage: DataFrame) -> DataFrame:
    return materialize(lineage.selectExpr("source_table AS src", "target_table AS dst"))


def _with_graph(mappings: DataFrame, edges: str) -> DataFrame:
    nodes = distinct_names("instances.name")
    return with_columns_once(mappings, nodes=nodes, edges=induced_edges(edges, nodes))


def _with_levels(graphs: DataFrame) -> DataFrame:
    indexed = with_columns_once(
        graphs, next_steps=successors("edges"), previous_steps=predecessors("edges")
    )
    return with_columns_once(
        indexed, levels=longest_distances("nodes", "next_steps", "previous_steps")
    )


def _with_table_flows(
    graphs: DataFrame, source_tables: str, target_tables: str
) -> DataFrame:
    """Return the current mappings with ``flows``: the distinct (source table, reachable target table) pairs."""
    target_index = index_by(target_tables, "step", value="table_name")
    indexed = with_columns_once(
        graphs, next_steps=successors("edges"), written=target_index
    )
    reachable_targets = lookup_all(
        "written",
        f"flatten({bfs_layers('next_steps', lookup('next_steps', 'source.step'))})",
    )
    flow_key = compound_key("source.table_name", "target")
    flows = flat_map(
        source_tables, f"source -> transform({reachable_targets}, target -> {flow_key})"
    )
    return current_mappings(indexed, f"array_distinct({flows}) AS flows")
