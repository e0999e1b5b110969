"""Direct port-level and transformation-level lineage for dialect A, derived from connectors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import (
    distinct_structs,
    for_each,
    index_by,
    let,
    lookup,
    pad_empty_with_null,
)
from flowatlas.functions.graphs import edge
from flowatlas.functions.text import join_with_arrow
from flowatlas.nested import (
    FIELD_MAP,
    STEP_LINK_COLUMNS,
    with_columns_once,
    explode_distinct,
    explode_grouped,
    struct_of,
)
from flowatlas.operators.flatten_a import PORT_GROUP

# SQL for the connectors that count as dataflow. A source and its qualifier are treated as a single step.
DATAFLOW_CONNECTORS = "filter(connectors, c -> c.to_type != 'Source Qualifier')"

# Matching an ungrouped port is equivalent to a lookup miss, so most transformations do not need to be indexed.
_GROUPED_PORTS_INDEX = let(
    "grouped",
    f"filter(transformations, t -> exists(t.ports, p -> {PORT_GROUP} IS NOT NULL)).name",
    f"""flatten(transform(filter(transformations, t -> array_contains(grouped, t.name)),
            t -> transform(t.ports, p -> struct(
                t.name AS transformation_name, t.type AS transformation_type, p.name AS port_name,
                struct({PORT_GROUP} AS group_name, p.ref_field AS ref_field) AS port))))""",
)

# Port lineage columns, derived from a connector ``c`` and its two endpoint ports. A field in a router's
# output group is a copy of the input field it references.
_PORT_LINK_COLUMNS = {
    "from_transformation": "c.from_transformation",
    "from_type": "c.from_type",
    "from_group": "from_port.group_name",
    "from_field": "c.from_field",
    "resolved_from_field": """
        CASE WHEN c.from_type = 'Router' AND from_port.group_name = 'INPUT' THEN NULL
             WHEN c.from_type = 'Router' AND from_port.group_name IS NOT NULL THEN from_port.ref_field
             ELSE c.from_field END""",
    "to_transformation": "c.to_transformation",
    "to_type": "c.to_type",
    "to_group": "to_port.group_name",
    "to_field": "c.to_field",
}


def connector_edges_sql(connectors: str) -> str:
    """Build SQL that maps each of the ``connectors`` to an edge between instance names."""
    return f"transform({connectors}, c -> {edge('c.from_transformation', 'c.to_transformation')})"


def index_ports(mappings: DataFrame) -> DataFrame:
    """Add the ``grouped_ports`` lookup index if it is not already present.

    The operators below call this internally. Jobs that run several can materialize the result to avoid recomputing it.
    """
    if "grouped_ports" in mappings.columns:
        return mappings
    index = index_by(
        _GROUPED_PORTS_INDEX,
        "transformation_name",
        "transformation_type",
        "port_name",
        value="port",
    )
    return with_columns_once(mappings, grouped_ports=index)


def port_lineage(mappings: DataFrame) -> DataFrame:
    """Return distinct connectors with both port groups, resolving router outputs to their input fields."""
    return explode_distinct(
        index_ports(mappings),
        _map_links_sql("connectors", struct_of(_PORT_LINK_COLUMNS)),
    )


def transformation_lineage(mappings: DataFrame) -> DataFrame:
    """Return the distinct links between transformations, including the group on each side."""
    return explode_distinct(
        index_ports(mappings),
        _map_links_sql(
            DATAFLOW_CONNECTORS, struct_of(_PORT_LINK_COLUMNS, *STEP_LINK_COLUMNS)
        ),
    )


def target_field_mapping(mappings: DataFrame, router_only: bool = False) -> DataFrame:
    """Return a sorted ``field->column`` list per target, with one entry per distinct incoming link.

    ``router_only`` restricts the list to fields that come directly from a router.
    """
    source_filter = "c.from_type = 'Router'" if router_only else "true"
    field_pair = join_with_arrow(
        _PORT_LINK_COLUMNS["resolved_from_field"], "c.to_field"
    )
    entry = f"struct(struct(c.to_transformation AS target_name) AS key, {field_pair} AS value, {struct_of(_PORT_LINK_COLUMNS)})"
    entries = _map_links_sql(
        f"filter(connectors, c -> c.to_type = 'Target Definition' AND {source_filter})",
        entry,
    )
    return explode_grouped(
        index_ports(mappings),
        distinct_structs(entries),
        "'Manual' AS field_map_option",
        FIELD_MAP,
    )


def ports_rename(mappings: DataFrame) -> DataFrame:
    """Return a sorted ``old->new`` list of renamed fields for each link between two transformations."""
    rename_connectors = "filter(connectors, c -> c.from_field != c.to_field AND c.to_type != 'Target Definition')"
    field_pair = join_with_arrow("c.from_field", "c.to_field")
    entry = f"struct({struct_of(_PORT_LINK_COLUMNS, *STEP_LINK_COLUMNS)} AS key, {field_pair} AS value, c.from_field)"
    return explode_grouped(
        index_ports(mappings),
        distinct_structs(_map_links_sql(rename_connectors, entry)),
        FIELD_MAP,
    )


def _map_links_sql(connectors: str, element_sql: str) -> str:
    """Build SQL that evaluates ``element_sql`` for each connector ``c`` and each matching ``from_port`` and ``to_port``."""
    port_lookups = {
        f"{side}_port": pad_empty_with_null(
            lookup(
                "grouped_ports",
                f"c.{side}_transformation",
                f"c.{side}_type",
                f"c.{side}_field",
            )
        )
        for side in ("from", "to")
    }
    return for_each(element_sql, c=connectors, **port_lookups)
