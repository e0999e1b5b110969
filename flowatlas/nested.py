"""Mapping key columns and helpers for nested data, shared by all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip

from flowatlas.functions.arrays import distinct_structs, group_entries

# ``export_id`` and ``mapping_no`` identify a mapping within one dialect. Its name may be duplicated or null.
MAPPING_KEY = ("export_id", "mapping_no", "mapping_name")
DIALECT_KEY = ("dialect", *MAPPING_KEY)

# The columns of a link between two transformations, in both dialects.
STEP_LINK_COLUMNS = (
    "from_transformation",
    "from_type",
    "from_group",
    "to_transformation",
    "to_type",
    "to_group",
)
# Summary expression for :func:`explode_grouped` that lists the ``field->field`` strings of a link or target.
FIELD_MAP = "array_join(values, ',') AS field_map"


def unnest(
    rows: DataFrame, array_col: str, outer: bool = False, **aliases: str
) -> DataFrame:
    """Explode ``array_col`` into one row per struct, replacing the column with the struct's fields.

    ``aliases`` maps new column names to field names. With ``outer``, an empty array produces one row
    of nulls instead of no rows.
    """
    generator = "explode_outer" if outer else "explode"
    exploded = rows.selectExpr(
        f"* EXCEPT (`{array_col}`)", f"{generator}(`{array_col}`) AS element"
    )
    other_fields = (
        f"element.* EXCEPT ({', '.join(aliases.values())})" if aliases else "element.*"
    )
    return exploded.selectExpr(
        "* EXCEPT (element)",
        *(f"element.`{field}` AS {name}" for name, field in aliases.items()),
        other_fields,
    )


def with_columns_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions that are evaluated exactly once per row.

    After ``withColumn`` the optimizer may inline an expression into each filter and lambda that uses
    it, which would parse a document or build an index repeatedly. Generators are never inlined,
    so the values are wrapped in one that yields a single row.
    """
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    replaced = ", ".join(name for name in rows.columns if name in columns)
    return rows.selectExpr(
        f"* EXCEPT ({replaced})" if replaced else "*",
        f"inline(array(struct({fields_sql})))",
    )


def prune_struct_fields(rows: DataFrame, array_col: str, *fields: str) -> DataFrame:
    """Prune the structs in ``array_col`` to ``fields``, so that a Parquet scan reads only those fields.

    Otherwise, Spark reads every field of an array that is passed to a lambda or to :func:`unnest`.
    """
    return rows.withColumn(
        array_col, arrays_zip(*(f"{array_col}.{field}" for field in fields))
    )


def explode_distinct(
    mappings: DataFrame, structs: str, key: tuple[str, ...] = MAPPING_KEY
) -> DataFrame:
    """Return one row per distinct struct in each mapping's SQL array ``structs``, without a shuffle."""
    return mappings.selectExpr(*key, f"inline({distinct_structs(structs)})")


def explode_grouped(
    mappings: DataFrame, entries: str, *summary_exprs: str
) -> DataFrame:
    """Group each mapping's ``entries`` by ``key`` and return one row per group, without a shuffle.

    Each ``key`` is a struct whose fields become columns. ``summary_exprs`` are SQL expressions over its ``values``.
    """
    return mappings.selectExpr(
        *MAPPING_KEY, f"inline({group_entries(entries)})"
    ).selectExpr(*MAPPING_KEY, "key.*", *summary_exprs)


def struct_of(fields: dict[str, str], *names: str) -> str:
    """Build a SQL struct from ``fields``, a dict of field name to SQL expression, restricted to ``names`` if given."""
    return (
        f"struct({', '.join(f'{fields[name]} AS {name}' for name in names or fields)})"
    )
