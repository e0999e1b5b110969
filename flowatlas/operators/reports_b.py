"""Reports for each transformation type in dialect B.

Each report takes the output of :func:`flowatlas.sources.dialect_b.mappings`. Conditions and expressions stay
form-encoded, and duplicate elements produce duplicate rows unless the report documents otherwise. Columns that
are always blank are placeholders for settings missing from the export, to be filled in manually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowatlas.functions.arrays import for_each
from flowatlas.functions.text import text_after, text_before
from flowatlas.nested import MAPPING_KEY, explode_grouped
from flowatlas.operators import flatten_b

# The form-encoded `` = `` that separates the two sides of a join condition.
_ENCODED_EQUALS = "+%3D+"

# SQL for the distinct flat files and tables that a mapping reads and writes. A flat file target
# without writer settings falls back to its source file and directory.
_DATABASE_TYPE = f"coalesce({text_after('d.connection_info', ':')}, '')"
SOURCES = f"""
    array_distinct(flatten(transform(filter(transformations, t -> contains(t.type, 'SourceTx')), t -> concat(
        transform(t.flat_files, f -> struct(
            t.name AS source_name, '' AS connection_name, 'FlatFile' AS source_type, f.source_file AS source_object)),
        transform(array_compact(array(t.table)), d -> struct(
            t.name AS source_name, coalesce(d.connection_name, '') AS connection_name,
            {_DATABASE_TYPE} AS source_type, d.name AS source_object))))))"""
TARGETS = f"""
    array_distinct(flatten(transform(filter(transformations, t -> contains(t.type, 'TargetTx')), t -> concat(
        transform(t.flat_files, f -> struct(
            t.name AS target_name, '' AS connection_name, 'FlatFile' AS target_type,
            coalesce(f.target_file, f.source_file) AS target_object,
            coalesce(f.target_directory, f.source_directory) AS file_directory)),
        transform(array_compact(array(t.table)), d -> struct(
            t.name AS target_name, coalesce(d.connection_name, '') AS connection_name,
            {_DATABASE_TYPE} AS target_type, d.name AS target_object, NULL AS file_directory))))))"""

LOOKUP_TYPE = "lookup:LookupTx"


def _get_transformations_by_type(mappings: DataFrame, qualified_type: str) -> DataFrame:
    return flatten_b.transformations(mappings).filter(
        col("transformation_type") == qualified_type
    )


def source_report(mappings: DataFrame) -> DataFrame:
    """Return the distinct tables and flat files that each mapping reads."""
    return mappings.selectExpr(*MAPPING_KEY, f"inline({SOURCES})")


def target_report(mappings: DataFrame) -> DataFrame:
    """Return the distinct tables and flat files that each mapping writes."""
    return mappings.selectExpr(*MAPPING_KEY, f"inline({TARGETS})")


def expression_report(mappings: DataFrame) -> DataFrame:
    """Return the computed fields of Expression transformations, excluding pass-through fields."""
    return (
        flatten_b.fields(mappings, "Expression")
        .filter("expression != field_name")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS expression_name",
            "'Output Field' AS field_type",
            "field_name",
            "data_type",
            "field_precision",
            "'0' AS field_scale",
            "expression AS expression_text",
        )
    )


def incoming_fields(mappings: DataFrame) -> DataFrame:
    """Return the sorted list of input fields for each Expression transformation."""
    entries_sql = for_each(
        "struct(struct(t.name AS transformation_name) AS key, f.name AS value)",
        where="f.input = 'true'",
        t="transformations",
        i="filter(t.interfaces, i -> i.family = 'Expression')",
        f="i.fields",
    )
    return explode_grouped(
        mappings,
        entries_sql,
        "'Include' AS rule_operator",
        "'Named Fields' AS selection_criteria",
        "array_join(values, ', ') AS detail_output",
    )


def new_fields(mappings: DataFrame) -> DataFrame:
    """Return the output fields of Java and SQL transformations."""
    return (
        flatten_b.fields(mappings, "Java", "Sql")
        .filter("interface_name = 'Output'")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name",
            "field_name",
            "'Output' AS field_type",
            "data_type",
            "field_precision",
            "'' AS field_scale",
        )
    )


def filter_report(mappings: DataFrame) -> DataFrame:
    """Return the condition of each filter."""
    return _get_transformations_by_type(mappings, "filter:FilterTx").selectExpr(
        *MAPPING_KEY,
        "transformation_name AS filter_name",
        "'Advanced' AS filter_type",
        "settings.filter_condition",
    )


def router_report(mappings: DataFrame) -> DataFrame:
    """Return the router groups that have a condition."""
    return (
        flatten_b.interfaces(mappings, "Router")
        .filter("transformation_type = 'router:RouterTx' AND condition IS NOT NULL")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS router_name",
            "interface_name AS group_name",
            "condition AS group_condition",
        )
    )


def aggregator_report(mappings: DataFrame) -> DataFrame:
    """Return the aggregator fields, with group-by columns flagged."""
    return flatten_b.fields(mappings, "Aggregator").selectExpr(
        *MAPPING_KEY,
        "transformation_name AS aggregator_name",
        "field_name AS port_name",
        "field_precision",
        "if(array_contains(group_by.field_id, field_id), 'True', 'False') AS is_aggregate_column",
    )


def sorter_report(mappings: DataFrame) -> DataFrame:
    """Return each sorter's key fields. The export has no sort direction, so all are reported as ``Ascending``."""
    return (
        flatten_b.fields(mappings, "Sorter")
        .selectExpr("*", "explode(sort_keys.field_id) AS key_id")
        .filter("key_id = field_id")
        .selectExpr(
            *MAPPING_KEY,
            "transformation_name AS sorter_name",
            "field_name AS sort_field",
            "'Ascending' AS sort_order",
        )
    )


def joiner_report(mappings: DataFrame) -> DataFrame:
    """Return each joiner's join type and its condition, split into the detail (left) and master (right) sides."""
    condition_sql = "settings.join_condition"
    separator_pos_sql = f"instr({condition_sql}, '+')"
    return _get_transformations_by_type(mappings, "joiner:JoinerTx").selectExpr(
        *MAPPING_KEY,
        "transformation_name AS joiner_name",
        "coalesce(settings.join_type, '') AS join_type",
        f"if({separator_pos_sql} = 0, '', substr({condition_sql}, {separator_pos_sql} + {len(_ENCODED_EQUALS)})) AS condition_master",
        f"{text_before(condition_sql, '+')} AS condition_detail",
    )


def lookup_report(mappings: DataFrame) -> DataFrame:
    """Return the table, connection, overrides and cache settings of each lookup."""
    return _get_transformations_by_type(mappings, LOOKUP_TYPE).selectExpr(
        *MAPPING_KEY,
        "transformation_name AS lookup_name",
        "'No' AS is_unconnected_lookup",
        "`table`.connection_name",
        "`table`.name AS lookup_object",
        "coalesce(settings.multiple_matches, '') AS multiple_matches",
        "`table`.sql_query AS sql_override",
        "`table`.filter_condition AS source_filter",
        "'No' AS caching_enabled",
        "if(settings.dynamic_cache = 'true', 'No', 'Yes') AS is_lookup_static",
        "settings.dynamic_cache AS is_dynamic_lookup",
        "settings.return_port AS return_fields",
    )


def sql_report(mappings: DataFrame) -> DataFrame:
    """Return the query (in ``sql_type``) and settings of each SQL transformation."""
    return _get_transformations_by_type(mappings, "sqltx:SqlTx").selectExpr(
        *MAPPING_KEY,
        "transformation_name",
        "'' AS connection_name",
        "settings.sql_query AS sql_type",
        "'' AS field_mapping",
        "settings.active AS is_active",
        "'' AS auto_commit",
        "settings.continue_on_error AS is_continue_on_error",
        "settings.max_output_rows AS max_output_row_count",
        "'' AS transformation_scope",
        "'' AS add_num_rows_affected_port",
    )


def java_report(mappings: DataFrame) -> DataFrame:
    """Return the code snippets and settings of each Java transformation."""
    return _get_transformations_by_type(mappings, "javatx:JavaTx").selectExpr(
        *MAPPING_KEY,
        "transformation_name",
        "settings.active AS is_active",
        "settings.scope AS transformation_scope",
        "'' AS enable_high_precision",
        "'' AS class_path",
        "settings.import_packages",
        "settings.helper_code",
        "settings.on_input_row",
        "settings.at_end_of_data",
        "'' AS on_receiving_transaction",
    )
