"""Build the catalog: ten flat tables that expose the mappings of both dialects to SQL in a common schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from flowatlas.functions.arrays import index_by, lookup
from flowatlas.functions.text import first_word
from flowatlas.nested import MAPPING_KEY, with_columns_once
from flowatlas.operators import flatten_a, flatten_b, lineage_b, reports_a, reports_b
from flowatlas.sources.dialect_b import SETTINGS, with_all_transformations

# Every table starts with these key columns, which identify the mapping that a row belongs to.
_MAPPING_KEY_SCHEMA = (
    "dialect string, export_id bigint, mapping_no int, mapping_name string"
)
_TRANSFORMATION_SCHEMA = "transformation_name string, transformation_type string"

TABLE_SCHEMAS = {
    "mapping": f"{_MAPPING_KEY_SCHEMA}, folder_name string, repository string, file_path string, exported_at timestamp",
    "transformation": f"{_MAPPING_KEY_SCHEMA}, {_TRANSFORMATION_SCHEMA}, short_type string",
    "instance": f"{_MAPPING_KEY_SCHEMA}, instance_id string, instance_name string, transformation_name string, role string",
    "port": f"""{_MAPPING_KEY_SCHEMA}, {_TRANSFORMATION_SCHEMA}, field_id string, port_name string, data_type string,
        field_precision bigint, field_scale bigint, port_type string, is_input boolean, is_output boolean,
        expression_text string, expression_type string, sort_direction string, group_name string,
        ref_field string, is_group_by boolean, is_sort_key boolean""",
    "group": f"{_MAPPING_KEY_SCHEMA}, transformation_name string, group_name string, group_type string, group_condition string",
    "attribute": f"{_MAPPING_KEY_SCHEMA}, {_TRANSFORMATION_SCHEMA}, attribute_name string, attribute_value string",
    "field_link": f"""{_MAPPING_KEY_SCHEMA}, from_transformation string, from_type string, from_field string,
        to_transformation string, to_type string, to_field string""",
    "instance_link": f"{_MAPPING_KEY_SCHEMA}, instance_id string, to_instance_id string",
    "data_object": f"""{_MAPPING_KEY_SCHEMA}, transformation_name string, table_name string, table_id string,
        connection_info string, connection_name string, file_name string, directory string""",
    "connection": f"""{_MAPPING_KEY_SCHEMA}, object_name string, object_type string, connection_name string,
        connection_subtype string""",
}

MAPPING_SIZES_SQL = """
    SELECT dialect, export_id, mapping_no, mapping_name,
           count_if(part = 'transformation') AS transformations,
           count_if(part = 'instance') AS instances,
           count_if(part = 'port') AS ports,
           count_if(part = 'group') AS port_groups,
           count_if(part = 'field_link') AS field_links,
           count_if(part = 'connection') AS connections
    FROM (SELECT dialect, export_id, mapping_no, mapping_name, 'mapping' AS part FROM mapping
          UNION ALL SELECT dialect, export_id, mapping_no, mapping_name, 'transformation' FROM transformation
          UNION ALL SELECT dialect, export_id, mapping_no, mapping_name, 'instance' FROM instance
          UNION ALL SELECT dialect, export_id, mapping_no, mapping_name, 'port' FROM port
          UNION ALL SELECT dialect, export_id, mapping_no, mapping_name, 'group' FROM `group`
          UNION ALL SELECT dialect, export_id, mapping_no, mapping_name, 'field_link' FROM field_link
          UNION ALL SELECT dialect, export_id, mapping_no, mapping_name, 'connection' FROM connection)
    GROUP BY dialect, export_id, mapping_no, mapping_name"""


def build_catalog_tables(
    mappings_a: DataFrame, compact_b: DataFrame, connections: DataFrame
) -> dict[str, DataFrame]:
    """Build every table in :data:`TABLE_SCHEMAS`. Columns that a dialect does not provide are null.

    The dialect B mappings must come from its ``compact_scan``.
    """
    tables_a = _build_tables_a(mappings_a, connections)
    tables_b = _build_tables_b(compact_b)
    return {
        name: _conform_to_schema(tables_a[name], "A", schema).union(
            _conform_to_schema(tables_b[name], "B", schema)
        )
        for name, schema in TABLE_SCHEMAS.items()
    }


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def mapping_sizes(spark: SparkSession) -> DataFrame:
    """Count each mapping's rows in the registered catalog views."""
    return spark.sql(MAPPING_SIZES_SQL)


def _conform_to_schema(df: DataFrame, dialect: str, schema: str) -> DataFrame:
    exprs = {name: name for name in df.columns} | {"dialect": f"'{dialect}'"}
    columns = (column.split() for column in schema.split(","))
    return df.selectExpr(
        *(
            f"CAST({exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
            for name, data_type in columns
        )
    )


def _union_connections(sources: DataFrame, targets: DataFrame) -> DataFrame:
    readers = sources.selectExpr(
        *MAPPING_KEY, "source_name", "'READER'", "connection_name", "source_type"
    )
    writers = targets.selectExpr(
        *MAPPING_KEY, "target_name", "'WRITER'", "connection_name", "target_type"
    )
    connections = readers.union(writers).toDF(
        *MAPPING_KEY,
        "object_name",
        "object_type",
        "connection_name",
        "connection_subtype",
    )
    return connections.filter("connection_name != ''")


def _build_tables_a(
    mappings: DataFrame, connections: DataFrame
) -> dict[str, DataFrame]:
    instances = flatten_a.instances(mappings)
    target_report = reports_a.target_report(mappings, connections).withColumnRenamed(
        "source_type", "target_type"
    )
    return {
        "mapping": mappings,
        "transformation": flatten_a.transformations(mappings).selectExpr(
            "*", f"{first_word('transformation_type')} AS short_type"
        ),
        "instance": instances.selectExpr(
            "*", "instance_name AS instance_id", "instance_type AS role"
        ),
        "port": flatten_a.ports(
            mappings, "p.is_sort_key <=> 'YES' AS is_sort_key"
        ).selectExpr(
            "*",
            "port_group AS group_name",
            "contains(port_type, 'INPUT') AS is_input",
            "contains(port_type, 'OUTPUT') AS is_output",
            "expression_type <=> 'GROUPBY' AS is_group_by",
        ),
        "group": flatten_a.groups(mappings),
        "attribute": flatten_a.attributes(mappings),
        "field_link": flatten_a.connectors(mappings),
        "instance_link": mappings.selectExpr(
            *MAPPING_KEY,
            """inline(array_distinct(transform(connectors,
                   c -> struct(c.from_transformation AS instance_id, c.to_transformation AS to_instance_id))))""",
        ),
        "data_object": instances.filter(
            "instance_type IN ('SOURCE', 'TARGET')"
        ).selectExpr(
            *MAPPING_KEY,
            "instance_name AS transformation_name",
            "transformation_name AS table_name",
            "dbd_name AS connection_info",
        ),
        "connection": _union_connections(
            reports_a.source_report(mappings, connections), target_report
        ),
    }


def _build_tables_b(mappings: DataFrame) -> dict[str, DataFrame]:
    full_mappings = with_all_transformations(mappings)
    transformations = flatten_b.transformations(full_mappings)
    stack_args = ", ".join(
        f"'{setting.attribute}', string(settings.{name})"
        for name, setting in SETTINGS.items()
    )
    is_target = "contains(transformation_type, 'TargetTx')"
    flat_files = flatten_b.flat_file_objects(full_mappings).selectExpr(
        "*",
        "flat_file_name AS table_name",
        f"coalesce(if({is_target}, target_file, NULL), source_file) AS file_name",
        f"coalesce(if({is_target}, target_directory, NULL), source_directory) AS directory",
    )
    return {
        "mapping": mappings,
        "transformation": transformations.withColumnRenamed("kind", "short_type"),
        "instance": mappings.selectExpr(
            *MAPPING_KEY,
            """inline(transform(instances, i -> struct(
                   i.id AS instance_id, i.name AS instance_name, i.name AS transformation_name,
                   CASE get(filter(transformations, t -> t.name = i.name), 0).kind
                       WHEN 'source' THEN 'SOURCE' WHEN 'target' THEN 'TARGET' ELSE 'TRANSFORMATION' END AS role)))""",
        ),
        "port": flatten_b.catalog_entries(
            full_mappings, "t.group_by", "t.sort_keys"
        ).selectExpr(
            "*",
            f"{flatten_b.data_type('field.type')} AS data_type",
            "field.precision AS field_precision",
            "field.scale AS field_scale",
            "field.input = 'true' AS is_input",
            "field.output = 'true' AS is_output",
            "field.expression AS expression_text",
            "array_contains(group_by.field_id, field_id) IS TRUE AS is_group_by",
            "array_contains(sort_keys.field_id, field_id) IS TRUE AS is_sort_key",
        ),
        "group": flatten_b.interfaces(full_mappings, "Router", "Union").selectExpr(
            "*",
            "interface_name AS group_name",
            "CASE 'true' WHEN interface_output THEN 'OUTPUT' WHEN interface_input THEN 'INPUT' END AS group_type",
            "condition AS group_condition",
        ),
        "attribute": transformations.selectExpr(
            "*",
            f"stack({len(SETTINGS)}, {stack_args}) AS (attribute_name, attribute_value)",
        ).filter("attribute_value IS NOT NULL"),
        "field_link": _field_links_b(mappings),
        "instance_link": flatten_b.instance_links(mappings).filter(
            "to_instance_id IS NOT NULL"
        ),
        "data_object": flatten_b.relational_objects(full_mappings).unionByName(
            flat_files, allowMissingColumns=True
        ),
        "connection": _union_connections(
            reports_b.source_report(full_mappings),
            reports_b.target_report(full_mappings),
        ),
    }


def _field_links_b(mappings: DataFrame) -> DataFrame:
    """Return one row per port that references an upstream port, resolving both endpoints where possible."""
    with_ports = with_columns_once(
        lineage_b.resolve_ports(mappings), all_ports=flatten_b.INSTANCE_PORTS
    )
    indexed = with_columns_once(
        with_ports,
        holders=index_by("all_ports", "port_id", value="transformation_name"),
    )
    ports = indexed.selectExpr(
        *MAPPING_KEY, "holders", "kinds", "names_by_port", "inline(all_ports)"
    )
    from_transformation = f"array_min({lookup('holders', 'from_port')})"
    return ports.filter("from_port IS NOT NULL").selectExpr(
        *MAPPING_KEY,
        f"{from_transformation} AS from_transformation",
        f"array_min({lookup('kinds', from_transformation)}) AS from_type",
        f"array_min({lookup('names_by_port', 'from_port')}.port_name) AS from_field",
        "transformation_name AS to_transformation",
        f"array_min({lookup('kinds', 'transformation_name')}) AS to_type",
        f"array_min({lookup('names_by_port', 'port_id')}.port_name) AS to_field",
    )
