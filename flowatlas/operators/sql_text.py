"""Extract the tables and columns read by SQL overrides, source filters and SQL transformations."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from flowatlas.functions.arrays import for_each
from flowatlas.functions.sql_names import read_names
from flowatlas.functions.text import form_decode
from flowatlas.nested import DIALECT_KEY, with_columns_once

_LINEAGE_COLUMNS = (
    "transformation_name",
    "origin",
    "table_name",
    "column_name",
    "problem",
)

_SOURCE = "get(filter(instances, i -> i.name = t.name), 0).associated_source"
_SOURCE_TABLE = f"get(filter(instances, i -> i.type = 'SOURCE' AND i.name = {_SOURCE}), 0).transformation_name"
_LOOKUP_TABLE = "get(filter(t.settings, n -> n.name = 'Lookup table name'), 0).value"

# Expressions listing where transformation ``t`` may contain SQL: the origin, the text and, for filters, the table.
_SQL_LOCATIONS_A = f"""transform(t.settings, s -> struct(
    CASE WHEN s.name IN ('Sql Query', 'Lookup Sql Override') THEN 'sql_override'
         WHEN s.name IN ('Source Filter', 'Lookup Source Filter') THEN 'source_filter'
         WHEN s.name = 'SQL Query' THEN 'sql_transformation' END AS origin,
    s.value AS text,
    CASE s.name WHEN 'Source Filter' THEN {_SOURCE_TABLE}
                WHEN 'Lookup Source Filter' THEN {_LOOKUP_TABLE} END AS filtered))"""
_SQL_LOCATIONS_B = f"""array(
    struct('sql_override' AS origin, t.table.sql_query AS text, NULL AS filtered),
    struct('source_filter' AS origin, {form_decode("t.table.filter_condition")} AS text, t.table.name AS filtered),
    struct('sql_transformation' AS origin, t.settings.sql_query AS text, NULL AS filtered))"""


def with_sql_texts_a(mappings: DataFrame) -> DataFrame:
    """Add ``sql_texts``: each ``sql`` statement in a mapping's transformation settings, with its ``origin``."""
    return _with_sql_texts(mappings, _SQL_LOCATIONS_A)


def with_sql_texts_b(mappings: DataFrame) -> DataFrame:
    """Add ``sql_texts``: each ``sql`` statement in a mapping's transformations or their tables, with its ``origin``."""
    return _with_sql_texts(mappings, _SQL_LOCATIONS_B)


def build_sql_text_lineage(mappings_with_sql: DataFrame) -> DataFrame:
    """Return the distinct tables and columns that each transformation's SQL reads, by ``origin``.

    Each table gets a row with a null ``column_name``. A column whose table is unresolved has a null ``table_name``.
    Names are upper-cased to match the table lineage, so that the two can be joined. If the result may be
    incomplete, a row with null names reports the ``problem``: ``not_a_query`` for a statement such as a procedure call,
    ``unknown_table`` for a parameter, function or unknown syntax in place of a table name, or ``unclosed_quote`` or
    ``unbalanced_brackets`` for malformed SQL, in which case nothing else is reported for that statement.
    """
    references = mappings_with_sql.select(
        *DIALECT_KEY, extract_sql_references().alias("findings")
    )
    # Use an outer explode: for an inner one, the optimizer adds a filter that would parse every statement twice.
    return references.selectExpr(*DIALECT_KEY, "inline_outer(findings)").filter(
        "origin IS NOT NULL"
    )


def extract_sql_references() -> Column:
    """Parse the ``sql_texts`` column into an array of :func:`build_sql_text_lineage` rows."""

    def parse_batch(batch: pa.Array) -> pa.Array:
        parsed_by_sql = {
            sql: read_names(sql)
            for sql in batch.flatten().field("sql").unique().to_pylist()
        }

        def build_rows(
            transformation_name: str | None, origin: str, sql: str
        ) -> list[tuple]:
            references, problems = parsed_by_sql[sql]
            rows = [
                *((*reference, None) for reference in references),
                *((None, None, problem) for problem in problems),
            ]
            return [(transformation_name, origin, *row) for row in rows]

        lineage_rows = [
            list({row for entry in entries or () for row in build_rows(**entry)})
            for entries in batch.to_pylist()
        ]
        return pa.array(
            lineage_rows,
            pa.list_(pa.struct(dict.fromkeys(_LINEAGE_COLUMNS, pa.string()))),
        )

    return arrow_udf(
        parse_batch,
        f"array<struct<{', '.join(f'{name}: string' for name in _LINEAGE_COLUMNS)}>>",
    )("sql_texts")


def _with_sql_texts(mappings: DataFrame, locations_sql: str) -> DataFrame:
    """Add ``sql_texts``, wrapping source filters in a SELECT so that all entries can be parsed the same way."""
    from_clause_sql = """coalesce(' FROM "' || replace(if(place.filtered = '', NULL, place.filtered), '"', '""') || '"', '')"""
    query_sql = f"if(place.origin = 'source_filter', concat('SELECT 1', {from_clause_sql}, ' WHERE ', place.text), place.text)"
    entry_sql = f"struct(t.name AS transformation_name, place.origin AS origin, {query_sql} AS sql)"
    has_sql = "place.origin IS NOT NULL AND place.text != ''"
    return with_columns_once(
        mappings,
        sql_texts=for_each(
            entry_sql, has_sql, t="transformations", place=locations_sql
        ),
    )
