"""Direct port-level and transformation-level lineage for dialect B.

Exports record lineage twice: as outline links between instances, and as links between their ports.
:func:`find_lineage_gaps` reports where the two disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import (
    distinct_structs,
    flat_map,
    for_each,
    index_by,
    let,
    lookup,
    lookup_all,
    pad_empty_with_null,
)
from flowatlas.functions.graphs import edge, induced_edges
from flowatlas.functions.text import join_with_arrow
from flowatlas.nested import (
    FIELD_MAP,
    MAPPING_KEY,
    with_columns_once,
    explode_distinct,
    explode_grouped,
    struct_of,
)
from flowatlas.operators.flatten_b import CATALOG_ENTRIES, INSTANCE_PORTS
from flowatlas.sources.dialect_b import PLACED_TRANSFORMATIONS

# SQL for edges between instance names. OUTLINE_EDGES has one per outline link to a known instance;
# TRANSFORMATION_EDGES keeps the distinct edges whose endpoints are both transformations.
_DOWNSTREAM_NAMES = lookup_all("names_by_id", "i.links.to_instance_id")
OUTLINE_EDGES = let(
    "names_by_id",
    index_by("instances", "id", value="name"),
    flat_map(
        "instances",
        f"i -> transform({_DOWNSTREAM_NAMES}, name -> {edge('i.name', 'name')})",
    ),
)
TRANSFORMATION_EDGES = induced_edges(OUTLINE_EDGES, "transformations.name")

_KINDS_BY_NAME = index_by(PLACED_TRANSFORMATIONS, "name", value="kind")
_FIELDS = f"""
    flatten(transform({PLACED_TRANSFORMATIONS}, t -> transform({CATALOG_ENTRIES}, e -> struct(
        t.name AS transformation_name, e.field_id AS field_id,
        struct(t.name AS transformation_name, e.port_name AS port_name, e.group_name AS group_name) AS names))))"""
_RESOLVED_PORTS = let(
    "names_by_field",
    index_by(_FIELDS, "transformation_name", "field_id", value="names"),
    flat_map(
        INSTANCE_PORTS,
        f"""p -> transform({lookup("names_by_field", "p.transformation_name", "p.field_id")}, names -> struct(
                p.port_id AS port_id, p.from_port AS from_port, p.to_ports AS to_ports, names AS names))""",
    ),
)

# Port lineage columns, derived from a port ``p`` and its upstream (``before``) and downstream (``after``) port names.
_PORT_LINK_COLUMNS = {
    "port_id": "p.port_id",
    "transformation_name": "p.names.transformation_name",
    "port_name": "p.names.port_name",
    "group_name": "p.names.group_name",
    "from_transformation": "before.transformation_name",
    "from_port_name": "before.port_name",
    "from_group": "before.group_name",
    "to_port_id": "to_port_id",
    "to_transformation": "after.transformation_name",
    "to_port_name": "after.port_name",
    "to_group": "after.group_name",
}
# Transformation-level columns for the incoming link of port ``p``.
_STEP_LINK_COLUMNS = {
    "from_transformation": "before.transformation_name",
    "from_type": "from_type",
    "from_group": "before.group_name",
    "to_transformation": "p.names.transformation_name",
    "to_type": "to_type",
    "to_group": "p.names.group_name",
}
_UPSTREAM_PORTS = lookup("names_by_port", "p.from_port")


def build_instance_lineage(mappings: DataFrame) -> DataFrame:
    """Return the outline links between transformations, deduplicated by endpoint names and kinds."""
    with_edges = with_columns_once(
        mappings, edges=TRANSFORMATION_EDGES, kinds=_KINDS_BY_NAME
    )
    links = with_edges.selectExpr(
        *MAPPING_KEY,
        "kinds",
        "inline(edges) AS (from_transformation, to_transformation)",
    )
    for side in ("from", "to"):
        links = links.selectExpr(
            "*", f"explode({lookup('kinds', f'{side}_transformation')}) AS {side}_type"
        )
    return links.selectExpr(
        *MAPPING_KEY,
        "from_transformation",
        "from_type",
        "'' AS from_group",
        "to_transformation",
        "to_type",
    )


def resolve_ports(mappings: DataFrame) -> DataFrame:
    """Add the resolved ports and lookup indexes used by the port-level operators, if not already present.

    ``ports`` has one entry per port and matching field, with that field's ``names``. Ports without a
    known field, such as those of lookup transformations, are excluded. ``names_by_port`` indexes the
    names by port id, and ``kinds`` indexes the kinds by transformation name.

    The operators below call this internally. Jobs that run several can materialize the result to avoid recomputing it.
    """
    if "names_by_port" in mappings.columns:
        return mappings
    with_ports = with_columns_once(
        mappings, ports=_RESOLVED_PORTS, kinds=_KINDS_BY_NAME
    )
    return with_columns_once(
        with_ports, names_by_port=index_by("ports", "port_id", value="names")
    )


def build_port_lineage(mappings: DataFrame) -> DataFrame:
    """Return each resolved port and its upstream port, with one row per downstream port."""
    return explode_distinct(
        resolve_ports(mappings), _map_port_links_sql(struct_of(_PORT_LINK_COLUMNS))
    )


def transformation_lineage(mappings: DataFrame) -> DataFrame:
    """Derive the distinct links between transformations from port links, including the group on each side."""
    return explode_distinct(
        resolve_ports(mappings), _map_incoming_links_sql(struct_of(_STEP_LINK_COLUMNS))
    )


def target_field_mapping(mappings: DataFrame) -> DataFrame:
    """Return a sorted ``field->column`` list per target, with one entry per incoming :func:`build_port_lineage` row."""
    target_key = "struct(after.transformation_name AS target_name)"
    field_pair = join_with_arrow("p.names.port_name", "after.port_name")
    entries = _map_port_links_sql(
        f"struct({target_key} AS key, {field_pair} AS value, {struct_of(_PORT_LINK_COLUMNS)})",
        where=f"array_contains({lookup('kinds', 'after.transformation_name')}, 'target')",
    )
    return explode_grouped(
        resolve_ports(mappings),
        distinct_structs(entries),
        "'Manual' AS field_map_option",
        FIELD_MAP,
    )


def ports_rename(mappings: DataFrame) -> DataFrame:
    """Return a sorted ``old->new`` list of renamed ports for each link between two transformations."""
    field_pair = join_with_arrow("before.port_name", "p.names.port_name")
    entries = _map_incoming_links_sql(
        f"struct({struct_of(_STEP_LINK_COLUMNS)} AS key, {field_pair} AS value, p.port_id, p.names.port_name)",
        where="before.port_name != p.names.port_name AND to_type != 'target'",
    )
    return explode_grouped(
        resolve_ports(mappings), distinct_structs(entries), FIELD_MAP
    )


def find_lineage_gaps(mappings: DataFrame) -> DataFrame:
    """Return the links between transformations that appear only in the ``outline`` or only in the ``ports``."""
    port_edge = edge("before.transformation_name", "p.names.transformation_name")
    port_edges = flat_map(
        "ports",
        f"p -> transform({lookup('names_by_port', 'p.from_port')}, before -> {port_edge})",
    )
    unmatched_edges = "map('outline', array_except(outline, wired), 'ports', array_except(wired, outline))"
    return (
        with_columns_once(
            resolve_ports(mappings),
            outline=TRANSFORMATION_EDGES,
            wired=f"array_distinct({port_edges})",
        )
        .selectExpr(*MAPPING_KEY, f"explode({unmatched_edges}) AS (found_in, edges)")
        .selectExpr(
            *MAPPING_KEY,
            "inline(edges) AS (from_transformation, to_transformation)",
            "found_in",
        )
    )


def _map_port_links_sql(element_sql: str, where: str = "true") -> str:
    """Build SQL that evaluates ``element_sql`` for each port ``p`` and its linked ports.

    ``before`` is null if there is no upstream port, and ``after`` is null if there is no downstream port.
    """
    return for_each(
        element_sql,
        where,
        p="ports",
        before=pad_empty_with_null(_UPSTREAM_PORTS),
        to_port_id=pad_empty_with_null("array_remove(split(p.to_ports, ' '), '')"),
        after=pad_empty_with_null(lookup("names_by_port", "to_port_id")),
    )


def _map_incoming_links_sql(element_sql: str, where: str = "true") -> str:
    """Build SQL that evaluates ``element_sql`` for each port ``p``, upstream port ``before`` and pair of their kinds."""
    kind_lookups = {
        f"{side}_type": lookup("kinds", _STEP_LINK_COLUMNS[f"{side}_transformation"])
        for side in ("from", "to")
    }
    return for_each(
        element_sql, where, p="ports", before=_UPSTREAM_PORTS, **kind_lookups
    )
