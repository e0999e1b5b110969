"""Trace target columns back to their source columns through any number of steps.

Each mapping is represented as a port graph, stored in one row with these array columns:

* ``edges``: the links between transformations, and from each port to the ports derived from it;
* ``sources`` and ``targets``: structs that pair a ``column`` with a graph ``node`` that represents it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import (
    compound_key,
    flat_map,
    group_by,
    index_by,
    key_part,
    let,
    lookup,
    lookup_all,
)
from flowatlas.functions.graphs import shortest_distances, edge, successors
from flowatlas.functions.text import form_decode, words
from flowatlas.nested import MAPPING_KEY, with_columns_once
from flowatlas.operators.dependencies import TABLES_A, TABLES_B, count_flows
from flowatlas.operators.flatten_b import CATALOG_ENTRIES, INSTANCE_PORTS
from flowatlas.operators.large_graphs import (
    distances_from_origins,
    with_shuffle_join_hint,
)
from flowatlas.operators.versions import current_mappings
from flowatlas.storage import materialize


def column_lineage(port_graphs: DataFrame) -> DataFrame:
    """Return one row per source column and reachable target column, with the minimum ``hops`` between them."""
    return _with_lineage_traces(port_graphs).selectExpr(*MAPPING_KEY, "inline(traces)")


def table_column_lineage(scanned_a: DataFrame, scanned_b: DataFrame) -> DataFrame:
    """Return the lineage edges between table columns, with the number of current ``mappings`` containing each.

    This is table lineage at column granularity. Names are upper-cased so that rows can be joined
    across mappings. Sequences are excluded because they are not tables.
    """

    def with_column_flows(
        port_graphs: DataFrame, table_exprs: tuple[str, str]
    ) -> DataFrame:
        source_index, target_index = (
            index_by(expr, "step", value="table_name") for expr in table_exprs
        )
        indexed = with_columns_once(
            _with_lineage_traces(port_graphs), read=source_index, written=target_index
        )
        flow_key = compound_key(
            "origin", "upper(trace.source_field)", "goal", "upper(trace.target_field)"
        )
        source_to_flows = f"origin -> transform({lookup('written', 'trace.target_name')}, goal -> {flow_key})"
        trace_to_flows = (
            f"trace -> {flat_map(lookup('read', 'trace.source_name'), source_to_flows)}"
        )
        return current_mappings(
            indexed, f"array_distinct({flat_map('traces', trace_to_flows)}) AS flows"
        )

    all_flows = with_column_flows(port_graphs_a(scanned_a), TABLES_A).unionByName(
        with_column_flows(port_graphs_b(scanned_b), TABLES_B)
    )
    return count_flows(
        all_flows, "source_table", "source_column", "target_table", "target_column"
    )


def column_origins(lineage: DataFrame) -> DataFrame:
    """Trace each target column in :func:`table_column_lineage` to its origins, the columns with no incoming edges.

    Returns one row per column and origin, where ``hops`` is the minimum number of mappings between them. A column
    reachable only from a cycle with no external input gets a single row with null origin and ``hops``.
    """
    source_key, target_key = (
        compound_key(f"{side}_table", f"{side}_column") for side in ("source", "target")
    )
    edges = materialize(
        lineage.selectExpr(f"{source_key} AS src", f"{target_key} AS dst").filter(
            "src != dst"
        )
    )
    target_nodes = edges.selectExpr("dst AS node").distinct()
    return target_nodes.join(
        with_shuffle_join_hint(distances_from_origins(edges)), "node", "left"
    ).selectExpr(
        f"{key_part('node', 1)} AS table_name",
        f"{key_part('node', 2)} AS column_name",
        f"{key_part('origin', 1)} AS origin_table",
        f"{key_part('origin', 2)} AS origin_column",
        "hops",
    )


def port_graphs_a(mappings: DataFrame) -> DataFrame:
    """Build dialect A port graphs, where each node is an (instance name, field name) pair.

    Within a transformation, a port depends on the ports named in its ``ref_field`` or expression. A
    union matches ports by position: the nth port of each input group maps to the nth output port.
    """
    referenced_names = (
        f"concat(array(p.ref_field), coalesce({words('p.expression')}, array()))"
    )
    upstream_ports = f"filter({referenced_names}, name -> name != p.name AND array_contains(port_names, name))"
    expression_edges = let(
        "port_names",
        "t.ports.name",
        flat_map(
            "t.ports",
            f"p -> transform({upstream_ports}, name -> {edge('name', 'p.name')})",
        ),
    )
    union_edges = flat_map(
        "if(t.type = 'Union', array_except(array_compact(t.ports.group_name), array('OUTPUT')), array())",
        f"""input -> zip_with(filter(t.ports, p -> p.group_name = input).name,
                              filter(t.ports, p -> p.group_name = 'OUTPUT').name, (a, b) -> {edge("a", "b")})""",
    )
    qualified_edge = edge(
        compound_key("t.name", "e.src"), compound_key("t.name", "e.dst")
    )
    internal_edges = flat_map(
        "transformations",
        f"t -> transform(concat({expression_edges}, {union_edges}), e -> {qualified_edge})",
    )

    src_node = compound_key("c.from_transformation", "c.from_field")
    dst_node = compound_key("c.to_transformation", "c.to_field")
    connector_edges = f"transform(connectors, c -> {edge(src_node, dst_node)})"
    return with_columns_once(
        mappings,
        edges=f"filter(concat({connector_edges}, {internal_edges}), e -> e.dst IS NOT NULL)",
        sources=f"""transform(filter(connectors, c -> c.from_type IN ('Source Definition', 'Sequence')),
                              c -> struct({src_node} AS column, {src_node} AS node))""",
        targets=f"""transform(filter(connectors, c -> c.to_type = 'Target Definition'),
                              c -> struct({dst_node} AS column, {dst_node} AS node))""",
    )


def port_graphs_b(mappings: DataFrame) -> DataFrame:
    """Build dialect B port graphs, where each node is the ID of a port that references a known field.

    Joiners, routers and unions pass each input field through to the output fields of the same name. In
    expressions and aggregators, a field depends on every field that its expression references.
    """
    port_links = f"""transform(filter({INSTANCE_PORTS}, p -> p.port_id IS NOT NULL), p -> struct(
        p.transformation_name AS transformation_name, p.field_id AS field_id,
        {edge("p.from_port", "p.port_id")} AS wire))"""
    indexed = with_columns_once(
        mappings,
        wires_by_field=index_by(
            port_links, "transformation_name", "field_id", value="wire"
        ),
    )
    ports = flat_map(
        CATALOG_ENTRIES,
        f"""e -> transform({lookup("wires_by_field", "t.name", "e.field_id")}, wire -> struct(
                wire.dst AS node, wire AS wire, {compound_key("t.name", "e.port_name")} AS column,
                e.port_name AS name, e.family AS family, e.field AS field))""",
    )
    with_steps = with_columns_once(
        indexed,
        steps=f"transform(transformations, t -> struct(t.kind AS kind, {ports} AS ports))",
    )

    passthrough_edges = _edges_by_name(
        gives="p.family IN ('Joiner', 'Router', 'Union') AND p.field.input = 'true'",
        takes="if(p.field.output = 'true', array(p.name), NULL)",
    )
    expression_edges = _edges_by_name(
        gives="p.family IN ('Expression', 'Aggregator')",
        takes=words(form_decode("p.field.expression")),
    )
    return with_columns_once(
        with_steps,
        edges=flat_map(
            "steps",
            f"step -> concat(step.ports.wire, {passthrough_edges}, {expression_edges})",
        ),
        sources="flatten(filter(steps, step -> step.kind IN ('source', 'sequence')).ports)",
        targets="flatten(filter(steps, step -> step.kind = 'target').ports)",
    )


def _with_lineage_traces(port_graphs: DataFrame) -> DataFrame:
    """Add ``traces``, an array of the :func:`column_lineage` rows, using one graph traversal per source column."""
    indexed = with_columns_once(
        port_graphs,
        next_nodes=successors("edges"),
        target_columns=index_by("targets", "node", value="column"),
    )
    reachable_targets = flat_map(
        f"map_entries({shortest_distances('next_nodes', 'source.values')})",
        f"node -> transform({lookup('target_columns', 'node.key')}, c -> struct(c AS column, node.value AS hops))",
    )
    trace = f"""struct(
        {key_part("source.key", 1)} AS source_name, {key_part("source.key", 2)} AS source_field,
        {key_part("target.key", 1)} AS target_name, {key_part("target.key", 2)} AS target_field,
        array_min(target.values) AS hops)"""
    source_to_traces = f"source -> transform({group_by(reachable_targets, 'column', value='hops')}, target -> {trace})"
    return with_columns_once(
        indexed,
        traces=flat_map(group_by("sources", "column", value="node"), source_to_traces),
    )


def _edges_by_name(gives: str, takes: str) -> str:
    """Return SQL for the edges within a ``step``, matching ports by name.

    Both arguments are SQL expressions on a port ``p``: ``gives`` is the predicate that selects upstream
    ports, and ``takes`` is the array of port names that ``p`` depends on.
    """
    port_to_edges = f"p -> transform({lookup_all('givers', takes)}, giver -> {edge('giver', 'p.node')})"
    return let(
        "givers",
        index_by(f"filter(step.ports, p -> {gives})", "name", value="node"),
        flat_map("step.ports", port_to_edges),
    )
