"""Flatten the nested elements of dialect A exports into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowatlas.nested import MAPPING_KEY, unnest

# SQL for the group of port ``p`` in transformation ``t``. Joiners declare no groups, so the master
# or detail side is inferred from the port type.
PORT_GROUP = """
    CASE WHEN t.type = 'Joiner' AND instr(p.port_type, '/MASTER') > 1 THEN 'Master'
         WHEN t.type = 'Joiner' AND instr(p.port_type, '/MASTER') = 0 THEN 'Detail'
         ELSE p.group_name END"""

# SQL for the comma-separated group names of transformation ``t``; null unless it is a router or a union.
GROUP_NAMES = "if(t.type IN ('Router', 'Union'), array_join(t.groups.name, ','), NULL)"


def transformations(mappings: DataFrame) -> DataFrame:
    """Return one row per transformation, with its ``groups``, ``settings`` and ``ports`` still nested."""
    return unnest(
        mappings.select(*MAPPING_KEY, "transformations"),
        "transformations",
        transformation_name="name",
        transformation_type="type",
    )


def ports(mappings: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per port of each transformation. Non-integer precision and scale values become null.

    ``extra_exprs`` are additional SQL select expressions on the port ``p``.
    """
    return (
        mappings.selectExpr(*MAPPING_KEY, "explode(transformations) AS t")
        .selectExpr(*MAPPING_KEY, "struct(t.name, t.type) AS t", "t.ports")
        .selectExpr(*MAPPING_KEY, "t", "explode(ports) AS p")
        .selectExpr(
            *MAPPING_KEY,
            "t.name AS transformation_name",
            "t.type AS transformation_type",
            "p.name AS port_name",
            "p.data_type",
            "p.precision AS field_precision",
            "p.scale AS field_scale",
            "p.port_type",
            "p.expression AS expression_text",
            "p.expression_type",
            "p.sort_direction",
            "p.ref_field",
            f"{PORT_GROUP} AS port_group",
            *extra_exprs,
        )
    )


def attributes(mappings: DataFrame) -> DataFrame:
    """Return one row per name-value setting of each transformation."""
    settings = unnest(
        transformations(mappings),
        "settings",
        attribute_name="name",
        attribute_value="value",
    )
    return settings.select(
        *MAPPING_KEY,
        "transformation_name",
        "transformation_type",
        "attribute_name",
        "attribute_value",
    )


def groups(mappings: DataFrame) -> DataFrame:
    """Return one row per port group of each transformation."""
    groups_df = unnest(
        transformations(mappings),
        "groups",
        group_name="name",
        group_type="type",
        group_condition="condition",
    )
    return groups_df.select(
        *MAPPING_KEY,
        "transformation_name",
        "group_name",
        "group_type",
        "group_condition",
    )


def instances(mappings: DataFrame) -> DataFrame:
    """Return one row per instance, with the object that it references."""
    return unnest(
        mappings.select(*MAPPING_KEY, "folder_name", "instances"),
        "instances",
        instance_name="name",
        instance_type="type",
    )


def connectors(mappings: DataFrame) -> DataFrame:
    """Return one row per connector, as it appears in the export."""
    return unnest(mappings.select(*MAPPING_KEY, "connectors"), "connectors")


def source_definitions(folders: DataFrame) -> DataFrame:
    """Return one row per source declared in a folder, including unused ones, with the folder's mapping names."""
    sources = folders.selectExpr(
        "export_id",
        "folder.name AS folder_name",
        "array_join(folder.mappings.name, ',') AS mapping_names",
        "explode(folder.source_definitions) AS source",
    )
    return sources.selectExpr(
        "* EXCEPT (source)",
        "source.business_name",
        "source.name AS source_name",
        "source.database_type",
    )


def export_wide_transformations(parsed_exports: DataFrame) -> DataFrame:
    """Pair every transformation in an export file with every mapping in the same file.

    This gives a file-level view. ``owner_mapping_no`` identifies the mapping that defines the transformation
    and is null for reusable ones. Transformations in files without mappings are still included.
    """
    files = parsed_exports.selectExpr(
        "export_id",
        "flatten(folders.mappings) AS mappings",
        "flatten(folders.transformations) AS reusable",
    )
    transformations_by_owner = files.selectExpr(
        "export_id",
        "mappings.name AS mapping_names",
        "posexplode(concat(array(reusable), mappings.transformations)) AS (owner, owned)",
    )
    return (
        unnest(
            transformations_by_owner,
            "owned",
            transformation_name="name",
            transformation_type="type",
        )
        .selectExpr("*", "posexplode_outer(mapping_names) AS (place, mapping_name)")
        .selectExpr(
            "export_id",
            "place + 1 AS mapping_no",
            "mapping_name",
            "transformation_name",
            "transformation_type",
            "nullif(owner, 0) AS owner_mapping_no",
        )
    )
