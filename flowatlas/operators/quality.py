"""Quality checks on the links within mappings, for cleanup before a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.arrays import (
    compound_key,
    distinct_names,
    flat_map,
    for_each,
    group_by,
    index_by,
    key_part,
    let,
    lookup,
    sort_and_join,
)
from flowatlas.nested import (
    DIALECT_KEY,
    MAPPING_KEY,
    with_columns_once,
    explode_distinct,
    struct_of,
)

_TYPED_PORTS = """
    flatten(transform(transformations, t -> transform(t.ports, p -> struct(
        t.name AS transformation_name, p.name AS port_name,
        struct(p.data_type AS type, p.precision AS precision,
               p.scale AS scale) AS port))))"""

_TYPE_MISMATCH_SQL = """
    CASE WHEN given.type != taken.type THEN array('type', given.type, taken.type)
         WHEN given.precision > taken.precision
             THEN array('precision', string(given.precision), string(taken.precision))
         WHEN given.scale > taken.scale THEN array('scale', string(given.scale), string(taken.scale)) END"""


def find_broken_links_a(mappings: DataFrame) -> DataFrame:
    """Return the distinct dangling references in dialect A connector endpoints and instances."""
    with_endpoints = with_columns_once(
        mappings,
        ends="""concat(transform(connectors, c -> struct(c.from_transformation AS step, c.from_field AS field)),
                       transform(connectors, c -> struct(c.to_transformation AS step, c.to_field AS field)))""",
    )
    endpoint_key = compound_key("e.step", "e.field")
    with_missing_refs = with_columns_once(
        with_endpoints,
        lost_instances="array_except(ends.step, array_compact(instances.name))",
        lost_ports=f"array_except(transform(ends, e -> {endpoint_key}), {_port_keys_sql('t.ports')})",
        placed="array_intersect(transformations.name, instances.name)",
    )
    is_port_missing = f"(e.field IS NULL OR array_contains(lost_ports, {endpoint_key})) AND array_contains(placed, e.step)"
    return _explode_problems(
        with_missing_refs,
        "transform(lost_instances, name -> array('unknown_instance', name, name))",
        f"transform(filter(ends, e -> {is_port_missing}), e -> array('unknown_port', e.step, e.field))",
        _unknown_transformations_sql(
            "filter(instances, i -> i.type = 'TRANSFORMATION')"
        ),
    )


def find_broken_links_b(mappings: DataFrame) -> DataFrame:
    """Return the distinct dangling references in dialect B links, ports and instances."""

    def port_values_sql(field: str) -> str:
        return f"concat(i.ports.{field}, flatten(i.ports.nested_ports).{field})"

    def dangling_refs_sql(problem: str, ref_ids: str, known_ids: str) -> str:
        missing_ids = f"array_except(flatten(transform(instances, i -> {ref_ids})), array_compact({known_ids}))"
        instance_findings = f"i -> transform(array_intersect({ref_ids}, lost), id -> array('{problem}', i.name, id))"
        return let(
            "lost",
            missing_ids,
            flat_map("if(size(lost) = 0, array(), instances)", instance_findings),
        )

    downstream_port_ids = (
        f"array_remove(split(array_join({port_values_sql('to_ports')}, ' '), ' '), '')"
    )
    linked_port_ids = (
        f"concat(array_compact({port_values_sql('from_port')}), {downstream_port_ids})"
    )
    return _explode_problems(
        mappings,
        dangling_refs_sql("unknown_instance", "i.links.to_instance_id", "instances.id"),
        dangling_refs_sql(
            "unknown_port",
            linked_port_ids,
            flat_map("instances", f"i -> {port_values_sql('id')}"),
        ),
        _unknown_transformations_sql("instances"),
    )


def find_unlinked_ports(mappings_a: DataFrame) -> DataFrame:
    """Return the distinct ports that have no connector on their declared input or output ``side``."""

    def unlinked_ports_sql(direction: str, endpoint: str) -> str:
        declared_ports = _port_keys_sql(
            f"filter(t.ports, p -> contains(p.port_type, '{direction}'))"
        )
        linked_ports = f"transform(connectors, c -> {compound_key(f'c.{endpoint}_transformation', f'c.{endpoint}_field')})"
        return f"array_except(array_compact({declared_ports}), {linked_ports})"

    unlinked_by_side = f"map('input', {unlinked_ports_sql('INPUT', 'to')}, 'output', {unlinked_ports_sql('OUTPUT', 'from')})"
    return (
        mappings_a.selectExpr(
            *MAPPING_KEY, f"explode({unlinked_by_side}) AS (side, ports)"
        )
        .selectExpr(*MAPPING_KEY, "side", "explode(ports) AS port")
        .selectExpr(
            *MAPPING_KEY,
            f"{key_part('port', 1)} AS transformation_name",
            f"{key_part('port', 2)} AS port_name",
            "side",
        )
    )


def find_link_type_mismatches(mappings_a: DataFrame) -> DataFrame:
    """Return the distinct links whose downstream port has a different ``type`` or a smaller ``precision`` or ``scale``.

    Only the first mismatch, in that order, is reported.
    """
    port_index = index_by(
        _TYPED_PORTS, "transformation_name", "port_name", value="port"
    )
    endpoint_columns = (
        "from_transformation",
        "from_field",
        "to_transformation",
        "to_field",
    )
    mismatch_columns = {
        "issue": "mismatch[0]",
        "from_value": "mismatch[1]",
        "to_value": "mismatch[2]",
    }
    mismatches = for_each(
        struct_of({name: f"c.{name}" for name in endpoint_columns} | mismatch_columns),
        where="mismatch IS NOT NULL",
        c="connectors",
        given=lookup("ports", "c.from_transformation", "c.from_field"),
        taken=lookup("ports", "c.to_transformation", "c.to_field"),
        mismatch=f"array({_TYPE_MISMATCH_SQL})",
    )
    return explode_distinct(with_columns_once(mappings_a, ports=port_index), mismatches)


def find_unmapped_target_fields(mappings_a: DataFrame) -> DataFrame:
    """Return each target's defined and mapped column counts, and a list of its unmapped columns."""
    targets = group_by(
        "filter(instances, i -> i.type = 'TARGET')", "name", value="transformation_name"
    )
    defined_columns = "flatten(filter(target_definitions, d -> array_contains(target.values, d.name)).columns).name"
    target_columns = f"""transform({targets}, target -> struct(
        target.key AS target_name, {distinct_names(defined_columns)} AS defined,
        filter(connectors, c -> c.to_transformation = target.key).to_field AS filled))"""
    return mappings_a.selectExpr(*MAPPING_KEY, f"inline({target_columns})").selectExpr(
        *MAPPING_KEY,
        "target_name",
        "bigint(size(defined)) AS defined_fields",
        "bigint(size(array_intersect(defined, filled))) AS mapped_fields",
        f"{sort_and_join('array_except(defined, filled)')} AS unmapped_fields",
    )


def _port_keys_sql(ports: str) -> str:
    """Build SQL for the (transformation name, port name) compound keys of the ``ports`` in each transformation ``t``."""
    return flat_map(
        "transformations",
        f"t -> transform({ports}, p -> {compound_key('t.name', 'p.name')})",
    )


def _unknown_transformations_sql(instances: str) -> str:
    missing_names = (
        f"array_except({instances}.name, array_compact(transformations.name))"
    )
    return f"transform({missing_names}, name -> array('unknown_transformation', name, name))"


def _explode_problems(mappings: DataFrame, *findings: str) -> DataFrame:
    """Explode SQL arrays of ``[problem, instance_name, missing_name]`` entries into distinct rows."""
    problem_struct = "struct(found[0] AS problem, found[1] AS instance_name, found[2] AS missing_name)"
    return explode_distinct(
        mappings,
        f"transform(concat({', '.join(findings)}), found -> {problem_struct})",
        DIALECT_KEY,
    )
