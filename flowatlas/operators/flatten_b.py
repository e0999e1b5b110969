"""Flatten the nested elements of dialect B exports into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.functions.text import text_after
from flowatlas.nested import MAPPING_KEY, unnest

# SQL for the comma-separated group names of transformation ``t``; null unless it is a router or a union.
GROUP_NAMES = """
    if(t.type IN ('router:RouterTx', 'uniontx:UnionTx'),
       array_join(filter(t.interfaces, i -> i.family IN ('Router', 'Union')).name, ','), NULL)"""

# SQL for all fields that a port of transformation ``t`` can reference: the fields of its non-lookup
# interfaces and the columns of its table and flat files. Interface names are used as group names
# only for transformation types that have multiple interfaces.
CATALOG_ENTRIES = """
    concat(
        flatten(transform(filter(t.interfaces, i -> i.family != 'Lookup'), i -> transform(i.fields, f -> struct(
            if(i.family IN ('Joiner', 'Router', 'Union', 'Sql', 'Java') AND i.name != '', i.name, NULL) AS group_name,
            f.name AS port_name, f.id AS field_id, i.family AS family, f AS field)))),
        transform(concat(coalesce(t.table.features, array()), flatten(t.flat_files.features)), f -> struct(
            NULL AS group_name, f.name AS port_name, f.id AS field_id, NULL AS family, NULL AS field)))"""

# SQL for the top-level and nested ports of all instances in a mapping.
INSTANCE_PORTS = """
    flatten(transform(instances, i -> concat(
        transform(i.ports, p -> struct(
            i.name AS transformation_name, false AS is_nested, p.id AS port_id, p.from_port AS from_port,
            p.field_id AS field_id, p.to_ports AS to_ports)),
        transform(flatten(i.ports.nested_ports), p -> struct(
            i.name AS transformation_name, true AS is_nested, p.id AS port_id, p.from_port AS from_port,
            p.field_id AS field_id, coalesce(p.to_ports, '') AS to_ports)))))"""


def data_type(encoded_type: str) -> str:
    """Return SQL that strips the package prefix, delimited by a URL-encoded slash, from a field's type."""
    return text_after(encoded_type, "%2F")


def transformations(mappings: DataFrame) -> DataFrame:
    """Return one row per transformation, with its interfaces, table and flat files still nested."""
    return unnest(
        mappings.select(*MAPPING_KEY, "transformations"),
        "transformations",
        transformation_name="name",
        transformation_type="type",
    )


def interfaces(mappings: DataFrame, *families: str) -> DataFrame:
    """Return one row per interface in the given families, with the columns of its transformation."""
    interfaces_df = unnest(
        transformations(mappings),
        "interfaces",
        interface_name="name",
        interface_input="input",
        interface_output="output",
    )
    return interfaces_df.filter(interfaces_df["family"].isin(*families))


def fields(mappings: DataFrame, *families: str) -> DataFrame:
    """Return one row per interface field in the given families, with its :func:`data_type`."""
    interfaces_df = interfaces(mappings, *families)
    fields_df = unnest(
        interfaces_df,
        "fields",
        field_id="id",
        field_name="name",
        field_precision="precision",
    )
    return fields_df.selectExpr("*", f"{data_type('type')} AS data_type")


def catalog_entries(mappings: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the rows of :func:`port_catalog` with the full ``field`` struct.

    ``extra_exprs`` are additional SQL select expressions on the transformation ``t``.
    """
    return mappings.selectExpr(
        *MAPPING_KEY, "explode(transformations) AS t"
    ).selectExpr(
        *MAPPING_KEY,
        "t.name AS transformation_name",
        "t.type AS transformation_type",
        *extra_exprs,
        f"inline({CATALOG_ENTRIES})",
    )


def port_catalog(mappings: DataFrame) -> DataFrame:
    """Return one row per field, table column or flat file column that a port can reference."""
    return catalog_entries(mappings).select(
        *MAPPING_KEY, "transformation_name", "group_name", "port_name", "field_id"
    )


def port_instances(mappings: DataFrame) -> DataFrame:
    """Return one row per top-level or nested port of each instance, with the IDs that it references."""
    return mappings.selectExpr(*MAPPING_KEY, f"inline({INSTANCE_PORTS})")


def instances(mappings: DataFrame) -> DataFrame:
    """Return one row per instance, with its ``links`` and ``ports`` still nested."""
    return unnest(
        mappings.select(*MAPPING_KEY, "instances"),
        "instances",
        instance_id="id",
        instance_name="name",
    )


def instance_links(mappings: DataFrame) -> DataFrame:
    """Return one row per outgoing link of each instance. Instances without links get one row with a null link."""
    links = unnest(instances(mappings), "links", outer=True)
    return links.select(*MAPPING_KEY, "instance_id", "instance_name", "to_instance_id")


def flat_file_objects(mappings: DataFrame) -> DataFrame:
    """Return one row per flat file used by each transformation, with the reader and writer settings."""
    return unnest(
        transformations(mappings), "flat_files", flat_file_name="name"
    ).select(
        *MAPPING_KEY,
        "transformation_name",
        "transformation_type",
        "flat_file_name",
        "source_file",
        "source_directory",
        "target_file",
        "target_directory",
    )


def relational_objects(mappings: DataFrame) -> DataFrame:
    """Return one row per transformation with a database table, accepting either attribute name for the table ID."""
    return (
        transformations(mappings)
        .filter("`table` IS NOT NULL")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name",
            "transformation_type",
            "`table`.name AS table_name",
            "coalesce(`table`.definitions, `table`.definition) AS table_id",
            "coalesce(`table`.connection_info, '') AS connection_info",
            "coalesce(`table`.connection_name, '') AS connection_name",
        )
    )
