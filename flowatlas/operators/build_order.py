"""Compute the build order of a mapping: its shortest source-to-target paths and the Main report.

Both dialects are first normalized to one row per mapping with these array columns:

* ``edges``: the dataflow edges between step names;
* ``starts`` and ``targets``: the start and end nodes of the paths;
* ``sources``: the start nodes listed first in the Main report, even if they have no outgoing edges;
* ``steps``: the ``name``, ``type`` and ``group_names`` of every step that the report may list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import distinct_names, lookup
from flowatlas.functions.graphs import (
    shortest_distances,
    edge,
    induced_edges,
    prune_to_shortest_paths,
    predecessors,
    bfs_layers,
    successors,
)
from flowatlas.nested import DIALECT_KEY, MAPPING_KEY, with_columns_once
from flowatlas.operators import flatten_a, flatten_b, lineage_b
from flowatlas.operators.lineage_a import DATAFLOW_CONNECTORS, connector_edges_sql

# SQL expressions for each Main report column, as (first row, ADD_TRANSFORMATION rows, last row).
# When there are no groups, dialect A uses null and dialect B uses an empty string.
_NO_GROUPS = "if(dialect = 'B', '', NULL)"
_MAIN_COLUMNS = {
    "group_key": ("'K1'", "'K1'", "'K1'"),
    "step_name": ("'CREATE_MAPPING'", "'ADD_TRANSFORMATION'", "'LINK_TRANSFORMATION'"),
    "object_name": ("mapping_name", "added[0].name", "''"),
    "object_type": ("'Mapping'", "array_min(added.type)", "''"),
    "object_description": ("'This is Test Mapping'", "''", "''"),
    "step_for": ("''", "mapping_name", "mapping_name"),
    "group_names": (_NO_GROUPS, "array_min(added.group_names)", _NO_GROUPS),
}

# Report order: sources, intermediate steps by earliest path position, start nodes linked directly
# to a target, then targets. Deduplication keeps the first occurrence of each name.
_INTERMEDIATE_STEPS = f"""
    flatten(transform(searches, s -> flatten(transform({prune_to_shortest_paths("targets", "s.layers", "previous_steps")},
        (names, place) -> if(place = 0, array(), transform(names, name -> struct(place AS place, name AS name)))))))"""
_LISTED_NAMES = f"""
    array_distinct(concat(
        sort_array(sources),
        sort_array({_INTERMEDIATE_STEPS}).name,
        sort_array(filter(searches, s -> arrays_overlap(get(s.layers, 1), targets)).start_name),
        sort_array(targets)))"""


def step_graphs_a(mappings: DataFrame) -> DataFrame:
    """Build dialect A graphs of transformations and targets linked by connectors. Sequences are also start nodes."""
    with_endpoints = with_columns_once(
        mappings,
        sources=_filter_names("transformations", "contains(x.type, 'Source')"),
        starts=_filter_names(
            "transformations",
            "contains(x.type, 'Source') OR contains(x.type, 'Sequence')",
        ),
        targets=_filter_names("instances", "x.type = 'TARGET'"),
    )
    return with_columns_once(
        with_endpoints,
        edges=induced_edges(
            connector_edges_sql(DATAFLOW_CONNECTORS),
            "concat(transformations.name, targets)",
        ),
        steps=f"""concat(
            transform(transformations, t -> struct(
                t.name AS name, if(t.type = 'Source Qualifier', 'Source', t.type) AS type,
                {flatten_a.GROUP_NAMES} AS group_names)),
            transform(targets, name -> struct(name AS name, 'target' AS type, NULL AS group_names)))""",
    )


def step_graphs_b(mappings: DataFrame) -> DataFrame:
    """Build dialect B graphs of transformations and outline links. Only sources with outgoing edges are start nodes."""
    with_edges = with_columns_once(mappings, edges=lineage_b.TRANSFORMATION_EDGES)
    sources, targets = (
        _filter_names("transformations", f"x.kind = '{kind}'")
        for kind in ("source", "target")
    )
    return with_columns_once(
        with_edges,
        starts=f"array_intersect({sources}, edges.src)",
        targets=f"array_intersect({targets}, instances.name)",
        steps=f"""transform(transformations, t -> struct(
            t.name AS name, t.kind AS type, coalesce({flatten_b.GROUP_NAMES}, '') AS group_names))""",
    ).selectExpr("*", "starts AS sources")


def step_edges(graphs: DataFrame) -> DataFrame:
    """Return an edge list for graph tools, flagging edges that leave a start node or enter a target."""
    return graphs.selectExpr(
        *DIALECT_KEY, "starts", "targets", "inline(edges)"
    ).selectExpr(
        *DIALECT_KEY,
        "src AS from_step",
        "dst AS to_step",
        "array_contains(starts, src) AS from_start",
        "array_contains(targets, dst) AS to_target",
    )


def shortest_path_members(
    graphs: DataFrame, max_hops: int | None = None, edge_filter: str | None = None
) -> DataFrame:
    """Return one row per start node, target within ``max_hops``, and step on any shortest path between them.

    ``hops`` is the shortest path length and ``path_position`` is the step's distance from the start node.
    ``edge_filter`` is a SQL predicate on ``src`` and ``dst`` that selects the edges to traverse.
    By default there is no hop limit or edge filter.
    """
    pruned_layers = prune_to_shortest_paths(
        "array(target_name)", "slice(layers, 1, hops + 1)", "previous_steps"
    )
    path = f"concat(slice({pruned_layers}, 1, hops), array(array(target_name)))"
    target_paths = f"""flatten(transform(layers, (reached, hops) -> transform(array_intersect(reached, targets),
        target_name -> struct(target_name AS target_name, hops AS hops, {path} AS path))))"""
    return (
        _with_bfs_layers(graphs, max_hops, edge_filter)
        .selectExpr(*MAPPING_KEY, "targets", "previous_steps", "inline(searches)")
        .selectExpr(*MAPPING_KEY, "start_name", f"inline({target_paths})")
        .selectExpr("*", "posexplode(path) AS (path_position, names)")
        .selectExpr(
            *MAPPING_KEY,
            "start_name",
            "target_name",
            "explode(names) AS node_name",
            "hops",
            "path_position",
        )
    )


def main_report(
    graphs: DataFrame, max_hops: int | None = None, edge_filter: str | None = None
) -> DataFrame:
    """Return the numbered steps to rebuild each mapping: create it, add its transformations, then link them.

    Each mapping's rows are contiguous and ordered, so no sort is needed before writing. Intermediate
    steps are included only if they lie on a path from :func:`shortest_path_members`; see
    :func:`steps_missing_from_main` for the omitted steps.
    """
    added_steps = (
        f"transform({_LISTED_NAMES}, name -> filter(steps, s -> s.name = name))"
    )
    numbered_steps = _with_bfs_layers(graphs, max_hops, edge_filter).selectExpr(
        *DIALECT_KEY,
        f"posexplode(concat(array(NULL), {added_steps}, array(NULL))) AS (step_no, added)",
    )
    columns = [
        f"CASE WHEN step_no = 0 THEN {create_expr} WHEN added IS NOT NULL THEN {add_expr} ELSE {link_expr} END AS {name}"
        for name, (create_expr, add_expr, link_expr) in _MAIN_COLUMNS.items()
    ]
    return numbered_steps.selectExpr(*MAPPING_KEY, "step_no", *columns)


def steps_missing_from_main(
    graphs: DataFrame, max_hops: int | None = None, edge_filter: str | None = None
) -> DataFrame:
    """Return the transformations omitted from :func:`main_report`, each with the first matching ``reason``.

    The reasons are ``unlinked``, ``no_source``, ``no_target``, ``too_far`` (exceeds ``max_hops``),
    ``sequence`` (only starts a multi-hop path) and ``detour`` (not on any shortest path).
    """
    with_distances = with_columns_once(
        _with_bfs_layers(graphs, max_hops, edge_filter),
        missing=f"array_except(array_compact(transformations.name), {_LISTED_NAMES})",
        from_start=shortest_distances("next_steps", "starts"),
        to_target=shortest_distances("previous_steps", "targets"),
    )
    reason = f"""
        CASE WHEN coalesce({lookup("next_steps", "name")}, {lookup("previous_steps", "name")}) IS NULL THEN 'unlinked'
             WHEN from_start[name] IS NULL THEN 'no_source'
             WHEN to_target[name] IS NULL THEN 'no_target'
             WHEN from_start[name] + to_target[name] > {"NULL" if max_hops is None else int(max_hops)} THEN 'too_far'
             WHEN from_start[name] = 0 THEN 'sequence'
             ELSE 'detour' END"""
    return with_distances.selectExpr("*", "explode(missing) AS name").selectExpr(
        *MAPPING_KEY, "name AS transformation_name", f"{reason} AS reason"
    )


def _filter_names(array: str, condition: str) -> str:
    return distinct_names(f"filter({array}, x -> {condition}).name")


def _with_bfs_layers(
    graphs: DataFrame, max_hops: int | None, edge_filter: str | None
) -> DataFrame:
    """Add adjacency indexes for the filtered edges, and ``searches``: the BFS ``layers`` from each ``start_name``."""
    edge_or_null = f"if({edge_filter or 'true'}, {edge('src', 'dst')}, NULL)"
    filtered_edges = (
        f"array_compact(zip_with(edges.src, edges.dst, (src, dst) -> {edge_or_null}))"
    )
    indexed = with_columns_once(
        graphs,
        next_steps=successors(filtered_edges),
        previous_steps=predecessors(filtered_edges),
    )
    layers = bfs_layers("next_steps", "array(start)", max_hops)
    return with_columns_once(
        indexed,
        searches=f"transform(starts, start -> struct(start AS start_name, {layers} AS layers))",
    )
