"""Build a single data dictionary from the table and file definitions across all exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from flowatlas.functions.arrays import group_entries
from flowatlas.operators.versions import (
    FILE_KEY,
    VERSION_ORDER_COLUMNS,
    filter_latest_exports,
)
from flowatlas.sources.documents import IS_VALID

_SIZE_COLUMNS = ("precision", "scale")


def build_data_dictionary(exports: DataFrame) -> DataFrame:
    """Aggregate the ``definitions`` in the latest exports by table and column, and flag conflicts.

    Takes the output of each dialect's ``definitions``, including those unused by any mapping. Names are upper-cased.
    ``missing_in`` counts the table's definitions that have at least one named column but lack this one.
    """
    latest_exports = filter_latest_exports(
        exports.filter(IS_VALID).select(
            *FILE_KEY, *VERSION_ORDER_COLUMNS, "definitions"
        )
    )
    definitions = latest_exports.selectExpr("inline(definitions)").filter(
        "name IS NOT NULL"
    )
    columns_by_name = group_entries(
        "transform(columns, c -> struct(upper(c.name) AS key, c AS value))"
    )
    columns = definitions.selectExpr(
        "upper(name) AS table_name", f"posexplode({columns_by_name}) AS (place, column)"
    )

    min_max_exprs = [
        f"{agg}(array_{agg}(column.values.{size})) AS {agg}_{size}"
        for size in _SIZE_COLUMNS
        for agg in ("min", "max")
    ]
    column_stats = columns.groupBy(
        "table_name", col("column.key").alias("column_name")
    ).agg(
        expr("count(*) AS definitions"),
        expr("count_if(place = 0) AS as_first_column"),
        expr(
            "sort_array(array_distinct(array_compact(flatten(collect_set(column.values.data_type))))) AS types"
        ),
        *map(expr, min_max_exprs),
    )
    # Each definition has exactly one first column, so this sum is the table's definition count.
    missing_in = F.sum("as_first_column").over(Window.partitionBy("table_name")) - col(
        "definitions"
    )
    has_conflict = " OR ".join(
        [
            "missing_in > 0",
            "size(types) > 1",
            *(f"min_{size} != max_{size}" for size in _SIZE_COLUMNS),
        ]
    )
    return column_stats.withColumn("missing_in", missing_in).selectExpr(
        "table_name",
        "column_name",
        "definitions",
        "missing_in",
        "array_join(types, ',') AS data_types",
        "min_precision",
        "max_precision",
        "max_scale",
        f"({has_conflict}) IS TRUE AS has_conflict",
    )
